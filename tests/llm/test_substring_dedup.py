from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm import corpus
from feedworks.llm.arrays import mix64
from feedworks.llm.substring_dedup import anchors, remove_duplicate_substrings
from feedworks.llm.words import NgramHasher
from tests.llm.support import (
    assert_same_rows,
    documents,
    id_sort_key,
    random_words,
    edge_case_rows,
    collect_results,
    words_of,
)
from tests.support import configured

SYMBOLS = st.integers(0, 3)


def brute_force(rows, size):
    def sliding_windows(words):
        return [
            (start, tuple(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        for _, window in sliding_windows(words_of(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        removed = {
            start + offset
            for start, window in sliding_windows(words)
            if first_doc_ids[window] != doc_id
            for offset in range(size)
        }
        yield doc_id, len(words), len(removed), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize("size", [1, 13, 50])
def test_substring_dedup_matches_brute_force(spark, size):
    rng = random.Random(size)
    passages = [random_words(rng, length) for length in (12, 13, 14, 49, 50, 120)]
    passages += [["la"] * 70, ["tick", "tock"] * 40, rng.choices("xy", k=300)]
    rows = []
    for doc_id in rng.sample(range(500), 80):
        fragments = [
            rng.choice(
                [rng.choice(passages)[rng.choice([0, 0, 1, 5]) :], random_words(rng, 3)]
            )
            for _ in range(5)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "\n", " \t"])
                    for fragment in fragments
                    for word in fragment
                ),
            )
        )
    long_passage = random_words(rng, 60_000)
    rows += [
        (600, " ".join(long_passage)),
        (601, " ".join(long_passage[-60:])),
        (602, " ".join(random_words(rng, 60) * 2)),
    ]
    edge_case_text = " ".join(random_words(rng, 70))
    rows += edge_case_rows(edge_case_text, f"before {edge_case_text}")

    actual = collect_results(
        remove_duplicate_substrings(documents(spark, rows), size),
        "doc_id",
        "n_words",
        "n_removed",
        "removed",
        "text",
    )
    expanded = (
        (
            *id_and_counts,
            [i for start, end in removed for i in range(start, end)],
            words_of(text),
        )
        for *id_and_counts, removed, text in actual
    )
    assert_same_rows(expanded, brute_force(rows, size))


def test_preserves_remaining_whitespace_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rows = [(1, "a b c"), (2, " x\n\na b  c\ty\n"), (3, "z a b c"), (4, None)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = dict(
            collect_results(
                remove_duplicate_substrings(documents(spark, rows), 3), "doc_id", "text"
            )
        )
    assert actual == {1: "a b c", 2: " x\n\ny\n", 3: "z ", 4: None}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SYMBOLS, min_size=1, max_size=60),
    st.lists(st.lists(SYMBOLS, max_size=8), min_size=3, max_size=3),
)
def test_anchor_is_independent_of_surrounding_context(window, context):
    before, between, after = context
    hasher = NgramHasher(
        mix64(np.array([*before, *window, *between, *window, *after]) + 1)
    )
    first_anchor, second_anchor = anchors(
        hasher, np.array([0, len(window) + len(between)]) + len(before), len(window)
    )
    assert first_anchor == second_anchor


def test_long_windows_produce_few_distinct_anchors():
    anchor_hashes = anchors(
        NgramHasher(mix64(np.arange(1, 10_000))), np.arange(9_000), 50
    )
    assert len(set(anchor_hashes.tolist())) < 0.4 * len(anchor_hashes)
