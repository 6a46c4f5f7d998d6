"""Exact maximum inner product search using branch and bound on ball trees (Ram and Gray, 2012).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task searches one
shard for one block. Shards are processed in waves of increasing size. Each query's current kth-best score is the
threshold for all shards in the next wave, which prune nodes that cannot reach it and return only rows that do.
"""

from __future__ import annotations

import heapq
import math
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedworks.frames import empty_frame
from feedworks.llm import arrays
from feedworks.llm.corpus import Workspace
from feedworks.session import get_shuffle_partitions

SHARD_ROWS = 32_768
BLOCK_ROWS = 4_096
LEAF_ROWS = 256
_WAVE_GROWTH = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_KEY = ["query_id", "variant"]
_HIT_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int = 64) -> Column:
    """Return floor(scale * x) for each component, or null if the vector or a component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 20,
    *,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id. With ``skip_own``, candidates with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Duplicate candidates are each ranked, while duplicate queries are
    deduplicated; different vectors with the same id are ranked separately. If either input is
    empty, the result is empty.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and the sizes are at least 1.")
    spark = vectors_df.sparkSession

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own, leaf_rows)

    def replicate_and_group(
        rows: DataFrame, partition_col: str, start: int, end: int
    ) -> GroupedData:
        replicated_df = rows.withColumn(
            partition_col, F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
        )
        return replicated_df.repartition(
            get_shuffle_partitions(spark), "block", "shard"
        ).groupBy("block", "shard")

    with Workspace(spark) as workspace:
        # At most k duplicates of a row can appear in the top k.
        counts_df = (
            _filter_valid_vectors(vectors_df).groupBy("vec_id", "vector").count()
        )
        candidates_df = workspace.keep(
            counts_df.selectExpr(
                "vector",
                f"explode(array_repeat(vec_id, int(least(count, {k})))) vec_id",
            )
        )
        unique_queries_df = workspace.keep(
            _filter_valid_vectors(queries_df)
            .distinct()
            .selectExpr("vec_id query_id", "xxhash64(vector) variant", "vector")
        )
        num_shards = max(math.ceil(candidates_df.count() / shard_rows), _WAVE_GROWTH)
        num_blocks = max(math.ceil(unique_queries_df.count() / block_rows), 1)
        candidates_df = candidates_df.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id", "vector"), num_shards).cast("int")
        )
        unique_queries_df = unique_queries_df.withColumn(
            "block", F.pmod(F.xxhash64(*_QUERY_KEY), num_blocks).cast("int")
        )

        rank = F.row_number().over(
            Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
        )
        top_k_df, start = empty_frame(spark, f"{_HIT_SCHEMA}, rank int"), 0
        while start < num_shards:
            end = min(max(start * _WAVE_GROWTH, 1), num_shards)
            thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
                *_QUERY_KEY, "score AS floor", "vec_id AS floor_id"
            )
            query_groups = replicate_and_group(
                unique_queries_df.join(thresholds_df, _QUERY_KEY, "left"),
                "shard",
                start,
                end,
            )
            candidate_groups = replicate_and_group(
                candidates_df.filter(F.col("shard").between(start, end - 1)),
                "block",
                0,
                num_blocks,
            )
            hits_df = (
                query_groups.cogroup(candidate_groups)
                .applyInArrow(search, _HIT_SCHEMA)
                .union(top_k_df.drop("rank"))
            )
            output_workspace = workspace if end < num_shards else Workspace(spark)
            top_k_df, start = (
                output_workspace.keep(
                    hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
                ),
                end,
            )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


class BallTreeNode:
    """A ball tree node covering the given ``rows`` of ``points``. It is split lazily on first visit."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        self.points, self.rows = points, rows
        node_points = points[rows].astype(np.float64)
        self.centre = node_points.mean(axis=0)
        self.radius = np.linalg.norm(node_points - self.centre, axis=1).max()

    @cached_property
    def halves(self) -> tuple[BallTreeNode, BallTreeNode]:
        """The two child nodes, split at the median projection onto the line between two distant pivots."""
        node_points = self.points[self.rows].astype(np.float64)
        left_pivot = node_points[
            np.linalg.norm(node_points - self.centre, axis=1).argmax()
        ]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        left_rows, right_rows = np.array_split(
            self.rows[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ],
            2,
        )
        return BallTreeNode(self.points, left_rows), BallTreeNode(
            self.points, right_rows
        )

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound, q·centre + |q| radius, plus a margin for rounding error."""
        margin = 1e-9 * (self.radius + np.linalg.norm(self.centre))
        return np.maximum(
            queries @ self.centre + norms * (self.radius + margin), _LOWEST
        )


class TopKSearch:
    """Track each query's top ``k`` ``scores`` and ``ids``, initialised to its threshold score and id."""

    def __init__(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ) -> None:
        self.queries, self.k = queries, k
        self.scores, self.ids = (
            np.repeat(column[:, None], k, axis=1)
            for column in (thresholds, threshold_ids)
        )
        self.is_hit = np.zeros(self.scores.shape, bool)
        self.products = 0

    def run(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        excluded_ids: np.ndarray | None,
        leaf_rows: int,
    ) -> None:
        """Search the tree best-first by upper bound, pruning at each node the queries it cannot improve."""
        queries = self.queries.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1)
        tie_breaker = count()
        root = BallTreeNode(points, np.arange(len(points)))
        heap = [
            (
                0.0,
                next(tie_breaker),
                root,
                np.arange(len(queries)),
                root.bounds(queries, norms),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.scores[active, -1]]
            if len(active) and len(node.rows) <= leaf_rows:
                self._offer(active, points[node.rows], ids[node.rows], excluded_ids)
            elif len(active):
                for child in node.halves:
                    bounds = child.bounds(queries[active], norms[active])
                    heapq.heappush(
                        heap, (-bounds.mean(), next(tie_breaker), child, active, bounds)
                    )

    def _offer(
        self,
        active: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        excluded_ids: np.ndarray | None,
    ) -> None:
        scores = _inner_products(self.queries[active], points)
        self.products += scores.size
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_candidate = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        if excluded_ids is not None:
            is_candidate &= ids != excluded_ids[active, None]
        rows, columns = np.nonzero(is_candidate)
        updated_queries = active[is_candidate.any(axis=1)]
        query_indices = np.concatenate(
            [active[rows], np.repeat(updated_queries, self.k)]
        )
        candidates = (scores[rows, columns], ids[columns], np.ones(len(rows), bool))
        state = (self.scores, self.ids, self.is_hit)
        merged = [
            np.concatenate([new, current[updated_queries].ravel()])
            for new, current in zip(candidates, state, strict=True)
        ]
        order = np.lexsort((merged[1], ~merged[0], query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        for current, values in zip(state, merged, strict=True):
            current[updated_queries] = values[top_indices]


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 if no sum can exceed 2^53 and Python integers otherwise."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max() < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ points.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool, leaf_rows: int
) -> pa.Table:
    buffers = [arrays.list_buffers(table["vector"]) for table in (block, shard)]
    num_dims = max(np.diff(offsets).max(initial=0) for offsets, _ in buffers)
    queries, points = (
        np.zeros((len(offsets) - 1, num_dims), np.int64) for offsets, _ in buffers
    )
    for matrix, (offsets, values) in zip((queries, points), buffers, strict=True):
        matrix[np.arange(num_dims) < np.diff(offsets)[:, None]] = values

    thresholds = block["floor"].fill_null(_LOWEST).to_numpy()
    threshold_ids = block["floor_id"].fill_null(_HIGHEST).to_numpy()
    search = TopKSearch(queries, thresholds, threshold_ids, k)
    if len(points):
        search.run(
            points,
            shard["vec_id"].to_numpy(),
            block["query_id"].to_numpy() if skip_own else None,
            leaf_rows,
        )
    hits = block.select(_QUERY_KEY).take(np.nonzero(search.is_hit)[0])
    hits = hits.append_column("vec_id", pa.array(search.ids[search.is_hit]))
    return hits.append_column("score", pa.array(search.scores[search.is_hit]))
