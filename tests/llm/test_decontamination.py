from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedworks.llm.arrays import mix64
from feedworks.llm.decontamination import (
    HammingIndex,
    find_leaks,
    phrase_fingerprints,
    window_fingerprints,
    with_long_lines,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    random_words,
    edge_case_rows,
    collect_results,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("shard_words", [300, 100_000])
def test_detects_injected_items_without_false_positives(spark, shard_words):
    rng = random.Random(1)
    items = {
        item_id: random_words(rng, size)
        for item_id, size in enumerate([3, 14, 23, 59, 59, 300])
    }

    def pad_words(words, prefix_length=20):
        return " ".join(
            [*random_words(rng, prefix_length), *words, *random_words(rng, 9)]
        )

    rows = [(item_id, pad_words(words)) for item_id, words in items.items()]
    expected = {
        item_id: [(item_id, 20, 20 + len(words), 1.0)]
        for item_id, words in items.items()
    }
    rows += [
        (10, "«" + "»,\n".join(items[2]).upper()),
        (11, pad_words(items[1] + items[2] + items[1], prefix_length=100_000)),
    ]
    expected |= {
        10: [(2, 0, 23, 1.0)],
        11: [(1, 100_000, 100_014, 1.0), (2, 100_014, 100_037, 1.0)],
    }
    rows += [
        (12, pad_words([*items[3][:30], "changed", *items[3][31:]])),
        (13, " ".join(items[4][2:])),
    ]
    expected |= {
        12: [(3, 20, 79, round(50 / 55, 9))],
        13: [(4, 0, 57, round(53 / 55, 9))],
    }
    rows += [
        (14, pad_words(items[3][:30])),
        (15, pad_words(items[3][::-1])),
        (16, pad_words([])),
    ]
    rows += [
        (17, " ".join(items[1][:7])),
        (18, " ".join(items[1][7:])),
        *edge_case_rows(" ".join(items[1]), "-".join(items[1])),
    ]
    benchmark_rows = [(item_id, " ".join(words)) for item_id, words in items.items()]
    benchmark_rows += [
        benchmark_rows[1],
        (6, None),
        (7, " ... "),
        (None, "found nowhere at all"),
    ]

    result_df = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, benchmark_rows),
        shard_words=shard_words,
    )
    actual = (
        (doc_id, list(map(tuple, leaks)))
        for doc_id, leaks in collect_results(result_df, "doc_id", "leaks")
    )
    expected |= dict.fromkeys([9004, 9005, None], [(1, 0, 14, 1.0)])
    assert_same_rows(
        actual,
        ((doc_id, expected.get(doc_id, []) if text else []) for doc_id, text in rows),
    )


def test_partial_copy_detection_matches_brute_force(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(4)
    items = [random_words(rng, rng.randrange(25, 90)) for _ in range(60)]
    items += [
        words + words[:12] for words in (random_words(rng, 40) for _ in range(10))
    ]

    rows, expected = [], []
    for item_id, item in enumerate(items):
        n_trimmed, item_shingles = len(item) * 15 // 100, shingles(item)
        gapped_copies = [
            item[:20] + random_words(rng, gap) + item[20:] for gap in (2, 30)
        ]
        for copy in (
            item[:-n_trimmed],
            item[n_trimmed:],
            item[2 * n_trimmed :],
            *gapped_copies,
        ):
            words = [
                *random_words(rng, rng.choice([0, 30])),
                *copy,
                *random_words(rng, rng.choice([0, 30])),
            ]
            similarity = max(
                len(shingles(words[i : i + len(item)]) & item_shingles)
                for i in range(len(words))
            ) / len(item_shingles)
            expected.append(
                (
                    len(rows),
                    [(item_id, round(similarity, 9))] if similarity >= 0.8 else [],
                )
            )
            rows.append((len(rows), " ".join(words)))
    result_df = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items)))),
    )
    actual = collect_results(result_df, "doc_id", "leaks")
    assert_same_rows(
        (
            (doc_id, [(leak.item_id, leak.similarity) for leak in leaks])
            for doc_id, leaks in actual
        ),
        expected,
    )


def test_idf_weighted_similarity_matches_brute_force(spark):
    # The benchmark items, built from shared and unique passages, and their copies are synthetic.
    rng = random.Random(5)
    passages = [random_words(rng, size) for size in (8, 15, 30, 40)]
    items = [
        rng.choice(passages[:2])
        + random_words(rng, rng.randint(3, 30))
        + rng.choice(passages)
        for _ in range(20)
    ]
    doc_freqs = Counter(shingle for item in items for shingle in shingles(item))

    def sum_idf(shingle_set):
        return sum(
            math.log1p(len(items) / doc_freqs[shingle]) for shingle in shingle_set
        )

    def expected_leaks(words):
        for item_id, item in enumerate(items):
            item_shingles = shingles(item)
            similarity = max(
                sum_idf(shingles(words[i : i + len(item)]) & item_shingles)
                for i in range(len(words))
            ) / sum_idf(item_shingles)
            yield from [(item_id, pytest.approx(similarity))] * (similarity >= 0.8)

    texts = [
        random_words(rng, 9) + copy
        for item in items
        for copy in (item[8:], item[:-12], item[:20] + item[21:])
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual = dict(collect_results(find_leaks(docs_df, benchmark_df), "doc_id", "leaks"))
    assert 10 < sum(map(bool, actual.values())) < len(texts)
    for doc_id, words in enumerate(texts):
        assert [(leak.item_id, leak.similarity) for leak in actual[doc_id]] == list(
            expected_leaks(words)
        )


def test_shared_boilerplate_is_not_flagged_as_leak(spark):
    rng = random.Random(2)
    template = random_words(rng, 90)
    items = [
        (item_id, " ".join(template + random_words(rng, 8))) for item_id in range(50)
    ]
    rows = [(1, " ".join(template + random_words(rng, 8))), (2, items[7][1])]
    actual = collect_results(
        find_leaks(documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)),
        "doc_id",
        "leaks",
    )
    assert {doc_id: [leak.item_id for leak in leaks] for doc_id, leaks in actual} == {
        1: [],
        2: [7],
    }


def test_adds_only_long_lines_unique_to_one_item(spark):
    rng = random.Random(3)
    instruction, question, other_question, answer = (
        " ".join(random_words(rng, size)) for size in (20, 13, 30, 12)
    )
    first_text = f"{instruction}\n{question}\n{answer}"
    second_text = f"{instruction}:\n{other_question}"
    items = [
        (1, first_text),
        (1, first_text),
        (2, first_text),
        (None, second_text),
        (3, None),
        (4, ""),
    ]
    passages = with_long_lines(
        make_df(spark, ITEM_SCHEMA, items).selectExpr("*", "0 AS line", "0 AS words")
    ).collect()
    assert_same_rows(
        map(tuple, passages), [*items, (1, question), (None, other_question)]
    )
    assert with_long_lines(make_df(spark, ITEM_SCHEMA, [])).isEmpty()


def test_one_and_two_word_items_require_exact_phrase_match(spark):
    rows = [
        (1, "an Aardvark"),
        (2, "red fox"),
        (3, "fox red"),
        (4, "fox"),
        (5, "aardvark"),
    ]
    result_df = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, [(1, "aardvark"), (2, "red fox")]),
    )
    actual = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in collect_results(result_df, "doc_id", "leaks")
    }
    assert actual == {1: [1], 2: [2], 3: [], 4: [], 5: [1]}


def test_phrase_fingerprints_reduce_false_positives_from_frequent_words():
    rng = np.random.default_rng(1)
    frequencies = 1 / np.arange(1, 3000)
    item_hashes, doc_hashes = (
        mix64(rng.choice(np.arange(1, 3000), 16_000, p=frequencies / frequencies.sum()))
        for _ in range(2)
    )

    def count_candidate_pairs(fingerprint_fn):
        ((_, _, indexed),), ((_, _, probes),) = fingerprint_fn(
            item_hashes, [40]
        ), fingerprint_fn(doc_hashes, [40])
        return sum(
            len(matches) for matches, _ in HammingIndex.of(indexed, 7).search(probes)
        )

    assert (
        count_candidate_pairs(phrase_fingerprints)
        < count_candidate_pairs(window_fingerprints) / 100
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert collect_results(
        find_leaks(documents(spark, [(1, "text")]), make_df(spark, ITEM_SCHEMA, [])),
        "leaks",
    ) == [([],)]


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = mix64(np.arange(50))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(13)))
        for _ in range(2000)
    ]
    probes = np.tile(fingerprints, 40) ^ np.array(flip_masks, np.uint64)
    batches = HammingIndex.of(fingerprints, radius).search(probes)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert {pair for batch in batches for pair in zip(*batch, strict=True)} == set(
        zip(*expected, strict=True)
    )


@pytest.mark.parametrize("size", [1, 14, 255, 256, 640])
def test_sliding_window_fingerprints_match_bitwise_majority(size):
    token_hashes = mix64(np.arange(40_000) % 977)
    fingerprints = np.concatenate(
        [batch for _, _, batch in window_fingerprints(token_hashes, [size])]
    )
    assert len(fingerprints) == len(token_hashes) - size + 1
    for start in (0, 16_383, 16_384, len(fingerprints) - 1):
        votes = [
            int((token_hashes[start : start + size] >> bit & 1).sum())
            for bit in range(64)
        ]
        assert fingerprints[start] == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > size
        )
