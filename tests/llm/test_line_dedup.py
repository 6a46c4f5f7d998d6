from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from feedworks.llm.corpus import Workspace
from feedworks.llm.line_candidates import block_masks, find_block_pairs, find_seed_pairs
from feedworks.llm.line_dedup import _anchor_bound, dedup_lines
from tests.llm.support import (
    assert_same_rows,
    documents,
    apply_random_edits,
    id_sort_key,
    random_words,
    collect_results,
    smallest_reachable,
)
from tests.support import make_df


def normalise_line(line):
    return " ".join(
        filter(None, regex.sub(r"[\p{P}\t\r\xA0]", " ", line.lower()).split(" "))
    )


def simhash(line):
    votes = np.zeros(64)
    for word in set(line.encode().split(b" ")):
        word_hash = xxhash.xxh64_intdigest(word, seed=42)
        votes += [(word_hash >> bit & 1) * 2 - 1 for bit in range(64)]
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force(rows, min_similarity):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        for i, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise_line(line), (id_sort_key(doc_id), i))
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in combinations(filter(None, first_seen), 2)
        if min(len(left), len(right)) / max(len(left), len(right))
        >= min_similarity - 1e-12
        and 1 - edit_distance(left, right) / max(len(left), len(right))
        >= min_similarity - 1e-12
    ]
    assert len(edges) > 20
    roots = smallest_reachable(first_seen.values(), edges)
    for doc_id, text in rows:
        lines = list(enumerate(text.split("\n")))
        removed_lines = [
            i
            for i, line in lines
            if normalise_line(line)
            and roots[first_seen[normalise_line(line)]] != (id_sort_key(doc_id), i)
        ]
        yield doc_id, len(lines), removed_lines, "\n".join(
            line for i, line in lines if i not in removed_lines
        )


@pytest.mark.parametrize(
    ("radius", "similarity", "group_rows"), [(3, 0.8, 4096), (8, 0.95, 8)]
)
def test_duplicate_groups_match_brute_force(
    spark, native_only, radius, similarity, group_rows
):
    rng = random.Random(radius)
    originals = [random_words(rng, length) for length in (3, 12, 40, 60, 128)]

    def random_line():
        words = apply_random_edits(rng, rng.choice(originals), rng.choice([0, 1, 1, 2]))
        words = rng.choice(
            [
                words,
                words,
                words[1:],
                words[:-1],
                [*words, words[-1]],
                rng.sample(words, len(words)),
            ]
        )
        return rng.choice(
            [
                " ".join(words),
                ", ".join(words) + ".",
                " ".join(random_words(rng, 8)),
                "",
            ]
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(4)))
        for doc_id in [None, *rng.sample(range(-9, 500), 70)]
    ]
    rows.append(rows[5])
    result_df = dedup_lines(
        documents(spark, rows),
        radius=radius,
        min_similarity=similarity,
        group_rows=group_rows,
    )
    assert_same_rows(
        collect_results(result_df, "doc_id", "n_lines", "removed_lines", "text"),
        brute_force(rows, similarity),
    )


def test_deduplicates_similar_lines_regardless_of_simhash_distance(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(4)
    pairs = [("hello", "hallo")]
    for length in range(2, 42, 2):
        words = random_words(rng, length)
        misspelt = [word + "x" * (i % 4 == 0) for i, word in enumerate(words)]
        pairs += [
            (" ".join(words), " ".join(copy))
            for copy in (misspelt, apply_random_edits(rng, words, length // 6 + 1))
        ]
    assert (
        sum((simhash(left) ^ simhash(right)).bit_count() > 11 for left, right in pairs)
        > 10
    )
    rows = list(enumerate(map("\n".join, pairs)))
    result_df = dedup_lines(documents(spark, rows))
    assert_same_rows(
        collect_results(result_df, "doc_id", "n_lines", "removed_lines", "text"),
        brute_force(rows, 0.8),
    )


def add_typos(rng, line, typo_rate):
    """Simulate typos by substituting single characters at random positions throughout the line."""
    chars = list(line)
    for i in rng.sample(
        [i for i, char in enumerate(line) if char != " "], int(len(line) * typo_rate)
    ):
        chars[i] = rng.choice("abcdefghijklmnopqrstuvwxyz".replace(chars[i], ""))
    return "".join(chars)


def test_blocking_finds_all_pairs_within_hamming_radius(spark):
    rng = random.Random(5)
    original = random_words(rng, 200)
    lines = list(
        enumerate(" ".join(apply_random_edits(rng, original, 1)) for _ in range(40))
    )
    fingerprints = [simhash(line) for _, line in lines]
    expected_pairs = {
        (i, j)
        for i, j in combinations(range(40), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    }
    with Workspace(spark) as workspace:
        input_dfs = make_df(spark, "node bigint, line string", lines), make_df(
            spark, "node bigint, root bigint", []
        )
        assert (
            set(
                map(
                    tuple, find_block_pairs(*input_dfs, 3, 0.8, 16, workspace).collect()
                )
            )
            == expected_pairs
        )
    assert 100 < len(expected_pairs) < 700


def test_seed_matches_aggregate_without_sort_and_preserve_offsets(spark):
    # The lines are synthetic. Many of their seeds start or end inside a multi-byte character.
    rng = random.Random(10)
    lines = ["".join(rng.choices("abcdefghijklmnopéßж語😀", k=300)) for _ in range(10)]
    rows = list(enumerate(lines + [f"new {line}" for line in lines]))
    with Workspace(spark) as workspace:
        pairs_df = find_seed_pairs(
            make_df(spark, "node bigint, line string", rows), 32, 0.8, 4096, workspace
        )
        assert "Sort" not in pairs_df._jdf.queryExecution().executedPlan().toString()
        actual = {
            (row.node, row.other_node): row
            for row in pairs_df.filter("NOT is_lone").collect()
        }
    assert set(actual) == {(node, node + 10) for node in range(10)}
    for (node, _), row in actual.items():
        assert (
            1 <= row.first_seed.at <= row.last_seed.at - 8 < len(lines[node].encode())
        )
        assert (
            row.first_seed.other_at - row.first_seed.at
            == row.last_seed.other_at - row.last_seed.at
            == len("new ")
        )


def test_exact_mode_matches_lines_with_every_fifth_character_changed(
    spark, native_only
):
    # The lines and their typos are synthetic.
    rng = random.Random(6)
    lines = [
        "".join(random_words(rng, 40))[:length].replace("é", "😀")
        for length in range(5, 130, 5)
    ]
    copies = [
        "".join("7" if i % 5 == 2 else char for i, char in enumerate(line))
        for line in lines
    ]
    hard_negatives = [
        line[:size] + "0" * len(line)
        for line in lines
        for size in (len(line) // 2, len(line))
    ]
    rows = list(enumerate(lines + copies + hard_negatives))
    result_df = dedup_lines(documents(spark, rows), seeds=1, exact=True)
    assert_same_rows(
        collect_results(result_df, "doc_id", "n_lines", "removed_lines", "text"),
        brute_force(rows, 0.8),
    )


def test_high_recall_for_copies_with_scattered_typos_in_sample_documents(
    spark, data_dir
):
    texts = pq.read_table(data_dir / "sf0.01" / "documents.parquet")["text"].to_pylist()
    rng = random.Random(7)
    lines = sorted(
        {
            normalise_line(line)
            for text in texts
            for line in text.split("\n")
            if 150 <= len(line) <= 600
        }
    )
    typo_rates = [0.05, 0.1, 0.15, 0.19] * 100
    copies = [
        add_typos(rng, line, rate)
        for line, rate in zip(
            rng.sample(lines, len(typo_rates)), typo_rates, strict=True
        )
    ]
    result_df = dedup_lines(
        make_df(
            spark,
            "doc_id bigint, text string",
            enumerate(texts + copies, start=-len(texts)),
        )
    )
    removed_by_rate = Counter(
        typo_rates[row.doc_id]
        for row in result_df.filter("doc_id >= 0 AND text = ''").collect()
    )
    assert all(removed_by_rate[rate] >= 90 for rate in typo_rates), removed_by_rate


def test_removes_shifted_copy_of_very_long_line(spark):
    words = random_words(random.Random(8), 150_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["new"] * 300 + words[:70_000] + words[70_900:] + ["end"])),
    ]
    assert_same_rows(
        collect_results(dedup_lines(documents(spark, rows)), "doc_id", "removed_lines"),
        [(1, []), (2, [0])],
    )


def test_anchor_bound_accepts_shifted_copies_and_never_underestimates_edit_distance(
    spark,
):
    # The lines and their typos are synthetic.
    rng = random.Random(9)
    lines = [" ".join(random_words(rng, length)) for length in range(40, 160, 5)]
    shifted_pairs = [
        (line, add_typos(rng, f"😀 {line[:90]} new {line[90:]}", 0.03))
        for line in lines
    ]
    other_pairs = [
        (line, other)
        for line in lines
        for other in (line[99:] + line[:99], line[:50] * 3, line[:24], lines[0])
    ]
    other_pairs += [
        tuple("".join(rng.choices("aé", k=rng.randrange(200))) for _ in range(2))
        for _ in range(100)
    ]
    other_pairs += [("", ""), ("", "a"), ("a" * 48, ""), ("a" * 48, "a" * 300)]
    pairs_df = make_df(
        spark,
        "one string, other string",
        shifted_pairs + other_pairs + [pair[::-1] for pair in other_pairs],
    )
    bounds = {
        (left, right): bound
        for left, right, bound in pairs_df.selectExpr("*", _anchor_bound()).collect()
    }
    assert all(
        bound >= (edit_distance(*pair) if all(pair) else len("".join(pair)))
        for pair, bound in bounds.items()
    )
    assert all(bounds[pair] <= len(pair[0]) // 5 for pair in shifted_pairs)


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(1), 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "Hello, world\n\n---\nhello  WORLD!\r\n\n---"),
        (4, "Hello world"),
    ]
    rows += [
        (5, long_line),
        (6, f"own\n{long_line[:500_000]}x{long_line[500_000:]}"),
        (None, "own"),
        (7, "twin\na"),
        (7, "twin\nb"),
    ]
    actual = collect_results(
        dedup_lines(documents(spark, rows)), "doc_id", "n_lines", "text"
    )
    assert sorted(text.count("twin") for doc_id, _, text in actual if doc_id == 7) == [
        0,
        1,
    ]
    expected = [
        (1, 0, None),
        (2, 0, ""),
        (3, 6, "Hello, world\n\n---\n\n---"),
        (4, 1, ""),
        (5, 1, long_line),
        (6, 2, "own"),
    ]
    assert_same_rows((row for row in actual if row[0] != 7), [*expected, (None, 1, "")])


@pytest.mark.parametrize("lines", [10, 10**8, 10**12])
def test_block_masks_tolerate_any_three_bit_flips(lines):
    masks = [mask % 2**64 for mask in block_masks(3, lines)]
    assert lines >> min(mask.bit_count() for mask in masks) <= 256
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
