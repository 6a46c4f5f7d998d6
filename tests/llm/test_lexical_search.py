"""All documents and queries in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedworks.llm.lexical_search import (
    Bm25,
    TopKAccumulator,
    build_index,
    rank_documents,
    search,
)
from feedworks.llm.signatures import Block, build_block, compute_probe_positions
from tests.llm.support import (
    assert_same_rows,
    documents,
    id_sort_key,
    random_words,
    edge_case_rows,
)
from tests.support import make_df

QUERY_SCHEMA = "item_id bigint, text string, query string, score string"


def tokenise(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def bm25_scores(texts, query, k1=8, b=75):
    term_counts = [Counter(tokenise(text)) for text in texts]
    n_docs = sum(map(bool, term_counts))
    total_length = sum(map(Counter.total, term_counts))
    scores = [0] * len(texts)
    for term, query_tf in Counter(tokenise(query)).items():
        postings = [
            (i, counts) for i, counts in enumerate(term_counts) if term in counts
        ]
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(postings) + 1)))
        for i, counts in postings:
            norm = 100 - b + b * counts.total() * n_docs // total_length
            scores[i] += (
                query_tf
                * idf
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            )
    return scores


def brute_force(rows, queries, k, **bm25_params):
    doc_ids, texts = zip(*set(rows), strict=True)
    for item_id, query in set(queries):
        ranked = sorted(
            zip(bm25_scores(texts, query, **bm25_params), doc_ids),
            key=lambda hit: (-hit[0], id_sort_key(hit[1])),
        )
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:k], 1)
            if score
        )


def zipf_text(rng, vocabulary, n_words):
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n_words)
    )


def make_query_df(spark, queries):
    return make_df(
        spark, QUERY_SCHEMA, [(*query, "clash", "clash") for query in queries]
    )


@pytest.mark.parametrize(
    ("k", "shard_terms", "k1", "b"), [(10, 10**6, 8, 75), (3, 200, 12, 100)]
)
def test_rankings_match_brute_force(spark, scratch, k, shard_terms, k1, b):
    rng = random.Random(k)
    vocabulary = random_words(rng, 800)
    rows = [
        (doc_id, zipf_text(rng, vocabulary, rng.choice([1, 5, 40, 300, 2000])))
        for doc_id in range(150)
    ]
    rows += [
        (doc_id, "Tied,TEXT_Éé 語😀") for doc_id in range(300, 270, -1)
    ] + edge_case_rows(rows[3][1], "tied lonely")
    rows.append((400, "filler " * 400_000 + "needle"))
    queries = [
        (item_id, zipf_text(rng, vocabulary, rng.choice([1, 4, 30])))
        for item_id in range(25)
    ]
    queries += [
        (30, "tied text Éé tied"),
        (31, "NEEDLE!"),
        (32, None),
        (33, "?!"),
        (34, "éé unheard"),
        (None, "x"),
    ]
    queries += [
        (35, "lonely"),
        (35, "lonely"),
        (35, "語😀"),
        (36, " ".join(vocabulary[:300])),
        (37, rows[3][1]),
    ]
    index = build_index(documents(spark, rows), scratch)
    result_df = search(
        index,
        make_query_df(spark, queries),
        k,
        ranking=Bm25(k1, b),
        shard_terms=shard_terms,
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        map(tuple, result_df.collect()), brute_force(rows, queries, k, k1=k1, b=b)
    )


def test_score_upper_bounds_hold_and_prune_most_documents():
    rng = random.Random(1)
    vocabulary = random_words(rng, 20_000)
    texts = [
        zipf_text(rng, vocabulary, rng.choice([20, 200, 1000])) for _ in range(1000)
    ]
    query = sorted(set(zipf_text(rng, vocabulary, 20).split()))
    block = Block(
        build_block(pa.array(range(len(texts))), pa.array(texts)), pa.array(query)
    )
    bm25 = Bm25()
    lengths = block.per_document("lengths")
    norms = bm25.norms(lengths, len(texts), int(lengths.sum()))
    weights = bm25.weights(block.holders(), len(texts))
    top_k = TopKAccumulator(
        np.array([len(query)]),
        np.arange(len(query)),
        compute_probe_positions(pa.array(query)),
        weights,
        10,
        bm25,
    )
    scores = bm25_scores(texts, " ".join(query))
    assert (top_k.upper_bounds(block, norms)[:, 0] >= scores).all()
    top_k.visit(block, norms)
    assert top_k.scores.tolist() == sorted(scores, reverse=True)[:10]
    assert top_k.rescored < 100


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_rows_when_corpus_or_queries_have_no_terms(spark, rows, queries):
    assert (
        rank_documents(documents(spark, rows), make_query_df(spark, queries)).collect()
        == []
    )
