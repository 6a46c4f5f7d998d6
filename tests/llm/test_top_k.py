from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm.top_k import TopKSearch, quantise, top_k
from tests.support import row_multiset, make_df

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, vectors, k, skip_own):
    def filter_valid(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in set(filter_valid(queries)):
        scores = (
            (
                max(
                    min(
                        sum(a * b for a, b in zip(query, vector, strict=False)),
                        2**63 - 1,
                    ),
                    -(2**63),
                ),
                vec_id,
            )
            for vec_id, vector in filter_valid(vectors)
            if not skip_own or vec_id != query_id
        )
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_hits, start=1)
        )


@pytest.mark.parametrize(("k", "skip_own"), [(7, True), (1000, False)])
def test_top_k_matches_brute_force(spark, k, skip_own):
    rng = random.Random(k)
    vectors = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(400)
    ]
    vectors += [(vec_id, [3, 3, 3, 3]) for vec_id in range(400, 500)]
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (None, [9]),
        (502, []),
        (503, [9]),
        (504, [0] * 4),
        (505, [4] * 6),
    ]
    edge_cases += [
        (505, [4] * 6),
        (505, [-4] * 4),
        (506, [2**55 + 1, 1]),
        (507, [-(2**62), 5]),
    ]
    queries, vectors = vectors[::15] + edge_cases, vectors + edge_cases
    input_dfs = (
        make_df(spark, SCHEMA, rows).withColumn("shard", F.lit("clash"))
        for rows in (queries, vectors)
    )
    result_df = top_k(
        *input_dfs, k, skip_own=skip_own, shard_rows=50, block_rows=20, leaf_rows=4
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force(queries, vectors, k, skip_own)
    )


def test_quantise_scales_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.01, 0.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([1.0, -math.inf],),
    ]
    quantised_df = make_df(spark, "embedding array<float>", rows).select(
        quantise(F.col("embedding"))
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bounds_and_shared_score_threshold_prune_dot_products():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-900, 900, (32, 8)), 64, axis=0) + rng.integers(
        -9, 9, (2048, 8)
    )

    def count_dot_products(min_score):
        search = TopKSearch(
            points[::64], np.full(32, min_score), np.zeros(32, np.int64), 5
        )
        search.run(points, np.arange(2048), None, leaf_rows=16)
        return search.products

    assert (
        count_dot_products(10**9) == 0 < count_dot_products(-(2**63)) < 0.3 * 32 * 2048
    )
