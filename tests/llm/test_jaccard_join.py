from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from feedworks.llm.jaccard_join import jaccard_groups
from tests.llm import support
from tests.llm.support import (
    assert_same_rows,
    documents,
    apply_random_edits,
    id_sort_key,
    random_words,
    edge_case_rows,
    collect_results,
    words_of,
)


def brute_force(rows, percent):
    docs = sorted(set(rows), key=lambda row: (id_sort_key(row[0]), row[1] or ""))
    doc_words = [words_of((text or "").encode().lower().decode()) for _, text in docs]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in doc_words
    ]
    edges = [
        (left, right)
        for left, right in combinations(range(len(docs)), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= percent * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    roots = support.smallest_reachable(range(len(docs)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    for node in map(docs.index, rows):
        yield docs[node][0], len(shingle_sets[node]), docs[roots[node]][0], degrees[
            node
        ]


def corpus():
    """Build rows with dense and sparse clusters, a long chain, a shared passage, and pairs at the Jaccard threshold."""
    rng = random.Random(3)
    dense_base, sparse_base, chain_base, passage, borderline, long_doc = (
        random_words(rng, size) for size in (300, 110, 700, 40, 24, 50_000)
    )
    texts = [apply_random_edits(rng, dense_base, 1) for _ in range(40)] + [
        apply_random_edits(rng, sparse_base, rng.randrange(5)) for _ in range(120)
    ]
    texts += [chain_base[start : start + 200] for start in rng.sample(range(500), 150)]
    texts += [passage + random_words(rng, rng.choice([2, 30])) for _ in range(30)]
    texts += [
        borderline,
        borderline[:20],
        borderline[5:],
        long_doc,
        long_doc[100:],
        ["la"] * 9,
        ["LA"] * 30,
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    rows = list(
        zip(rng.sample(range(2000), len(texts)), map(" ".join, texts), strict=True)
    )
    return rows + edge_case_rows(" ".join(chain_base[::3]), " ".join(chain_base[3::3]))


@pytest.mark.parametrize(
    ("percent", "task_weight"), [(80, 1 << 18), (80, 6_000), (93, 5_000)]
)
def test_components_and_link_counts_match_brute_force(spark, percent, task_weight):
    rows = corpus()
    result_df = jaccard_groups(
        documents(spark, rows), percent=percent, task_weight=task_weight
    )
    assert_same_rows(
        collect_results(result_df, "doc_id", "n_shingles", "component_id", "n_links"),
        brute_force(rows, percent),
    )


def test_disabling_link_counts_preserves_components(spark):
    rows = corpus()
    result_df = jaccard_groups(
        documents(spark, rows), count_links=False, task_weight=6_000
    )
    actual = collect_results(
        result_df, "doc_id", "n_shingles", "component_id", "is_first"
    )
    assert_same_rows(
        actual, ((*row[:3], row[0] == row[2]) for row in brute_force(rows, 80))
    )


def test_counting_hot_shingles_locally_preserves_links(spark, monkeypatch):
    monkeypatch.setattr("feedworks.llm.jaccard_join.HOT_ROWS", 25)
    rows = corpus()
    result_df = jaccard_groups(documents(spark, rows))
    assert_same_rows(
        collect_results(result_df, "doc_id", "n_shingles", "component_id", "n_links"),
        brute_force(rows, 80),
    )
