"""Exact set similarity self-join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. If a set is within ``radius`` of a set in another cell, then by the
triangle inequality it is at most 2 ``radius`` further from that cell's pivot than from its own. Sets in this
window are replicated to the other cell, and each cell is then joined independently and recursively (Jacox and
Samet, 2008). Spark recurses until a region fits in one task, and the recursion continues within that task.

Pivots cannot separate sets that all lie in each other's windows. Such a region is split into tiles, and each
tile pair gets its own task. Links (matching pairs) are never emitted individually: a task returns one row per set.

Each region member has these columns:

``set_id``, ``copies``, ``size``
    The set's id, the number of documents that share it, and its cardinality.
``shingles``
    The elements that may also occur in another set.
``skip``
    A bitmask of reasons to skip a comparison in this region. A pair is skipped if its sets share a bit.
``earlier``
    The set's other initial regions that precede this one. A pair is compared only in its first shared region.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_all
from feedworks.functions.evaluation import evaluate_once
from feedworks.llm import arrays
from feedworks.operators.joins import splittable
from feedworks.scratch import Scratch
from feedworks.session import get_shuffle_partitions

PIVOTS = 8
TASK_WEIGHT = 1 << 18
_LEAF_SETS = 32
_EPSILON = 1e-9
# The weight includes a fixed per-set overhead, so it also bounds the number of sets in a task.
_WEIGHT_EXPR = "size(shingles) + 256"
_SET_COLUMNS = ("set_id", "copies", "size", "shingles", "earlier")
_LEFT_TILE = 1
_RIGHT_TILE = 2
_FIRST_LEVEL_BIT = 4


class JoinSettings(NamedTuple):
    """Sets match if 100 * intersection >= ``percent`` * union. ``task_weight`` is the target total weight per task."""

    percent: int
    count_links: bool
    task_weight: int = TASK_WEIGHT

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100 + _EPSILON


def join_regions(
    members: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Self-join ``members`` within each ``region``. Return ``set_id``, ``root`` and ``n_links``, in several rows per set.

    The edges from each set to its roots yield the same connected components as the full similarity graph. With
    ``count_links``, a set's ``n_links`` sum to the total copies of its matching sets. Otherwise, two sets
    that both match a pivot are not compared, so a dense cluster takes linear time.
    """
    task_inputs, pivot_links = [], []
    members = scratch.keep(
        members.withColumns(
            {"skip": F.lit(0).cast("bigint"), "parent_sets": F.lit(2**62)}
        )
    )
    for level in count():
        regions = scratch.keep(_plan_region_steps(members, settings))
        steps = {row.step for row in regions.select("step").distinct().collect()}
        members_by_step = {
            step: members.join(
                regions.filter(F.col("step") == step).select("region", "sets"), "region"
            )
            for step in ("join", "tile", "split")
        }
        task_inputs.append(
            members_by_step["join"].select("region", "skip", *_SET_COLUMNS)
        )
        if "tile" in steps:
            task_inputs.append(_tile_pairs(members_by_step["tile"], settings, scratch))
        if "split" not in steps:
            break
        members = scratch.keep(
            _partition_by_pivot(members_by_step["split"], level, settings)
        )
        pivot_links.append(
            members.filter("root IS NOT NULL").selectExpr(
                "set_id", "root", "0L AS n_links"
            )
        )

    def join_region(region: pa.Table) -> pa.Table:
        return _Region(region, settings).join()

    partitioned = union_all(task_inputs).repartition(
        get_shuffle_partitions(members.sparkSession), "region"
    )
    joined = partitioned.groupBy("region").applyInArrow(
        join_region, "set_id bigint, root bigint, n_links bigint"
    )
    return union_all([joined, *pivot_links])


def _plan_region_steps(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Choose the next step (join, tile or split) for each region that still has candidate pairs."""
    agg_exprs = (
        "count(*) sets",
        f"sum({_WEIGHT_EXPR}) weight",
        "bit_and(skip) skip",
        "min(parent_sets) parent_sets",
    )
    regions = (
        members.groupBy("region")
        .agg(*map(F.expr, agg_exprs))
        .filter("sets > 1 AND skip = 0")
    )
    step_expr = f"""CASE WHEN weight <= {settings.task_weight} OR sets <= {PIVOTS} THEN 'join'
        WHEN 2 * sets > parent_sets THEN 'tile' ELSE 'split' END AS step"""
    return regions.selectExpr("region", "sets", step_expr)


def _partition_by_pivot(
    members: DataFrame, level: int, settings: JoinSettings
) -> DataFrame:
    """Assign each set to its nearest pivot's cell, and replicate it to earlier cells whose windows contain it.

    ``root`` is the cell's pivot if the set matches it.
    """
    sample_hash = F.xxhash64("set_id", "region")
    sampled = members.groupBy("region", F.pmod(sample_hash, PIVOTS).alias("slot")).agg(
        F.min_by(
            F.struct("set_id", "size", "shingles"),
            F.struct(F.expr("size - size(shingles)"), sample_hash),
        ).alias("pivot")
    )
    pivots = sampled.groupBy("region").agg(
        F.sort_array(F.collect_list("pivot")).alias("pivots")
    )
    overlaps_expr = "transform(pivots, p -> if(p.set_id = set_id, size, size(array_intersect(shingles, p.shingles))))"
    distances_expr = f"""zip_with({overlaps_expr}, pivots, (overlap, p) -> struct(
        1 - overlap / (size + p.size - overlap) AS distance,
        if(100L * overlap >= {settings.percent}L * (size + p.size - overlap), p.set_id, NULL) AS root))"""
    distances = members.join(splittable(pivots), "region").select(
        "*", evaluate_once(to_pivot=F.expr(distances_expr))
    )
    cells = distances.selectExpr(
        *members.columns,
        "array_min(to_pivot.distance) AS nearest",
        "array_position(to_pivot.distance, array_min(to_pivot.distance)) - 1 AS home",
        "posexplode(to_pivot) AS (cell, pivot)",
    ).filter(f"cell <= home AND pivot.distance <= nearest + {2 * settings.radius}")
    replica_bit = _FIRST_LEVEL_BIT << 2 * level
    match_bit = 0 if settings.count_links else _FIRST_LEVEL_BIT << 2 * level + 1
    skip_expr = f"skip | if(cell < home, {replica_bit}L, 0L) | if(pivot.root IS NULL, 0L, {match_bit}L) AS skip"
    return cells.selectExpr(
        "region || '/' || cell AS region",
        skip_expr,
        "sets AS parent_sets",
        "pivot.root",
        *_SET_COLUMNS,
    )


def _tile_pairs(
    members: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Hash sets with the same ``skip`` mask into tiles, and create a region for each tile pair to be compared."""
    num_tiles = F.expr(
        f"int(ceil(sum(least({_WEIGHT_EXPR}, {settings.task_weight})) / {settings.task_weight})) AS tiles"
    )
    tile_counts = scratch.keep(members.groupBy("region", "skip").agg(num_tiles))
    tiled = members.join(tile_counts, ["region", "skip"]).withColumn(
        "tile", F.expr("int(pmod(xxhash64(set_id), tiles))")
    )
    paired = tiled.join(
        tile_counts.toDF("region", "other_skip", "other_tiles"), "region"
    ).filter("skip & other_skip = 0")
    replicated = paired.selectExpr(
        "*", "explode(sequence(0, other_tiles - 1)) AS other_tile"
    )
    with_tile_ids = replicated.selectExpr(
        "*", "skip || '.' || tile AS own", "other_skip || '.' || other_tile AS other"
    )
    side_expr = f"CASE WHEN own < other THEN {_LEFT_TILE} WHEN own > other THEN {_RIGHT_TILE} ELSE 0 END"
    region_expr = (
        "concat_ws('/', region, least(own, other), greatest(own, other)) AS region"
    )
    return with_tile_ids.selectExpr(
        region_expr, f"skip | {side_expr} AS skip", *_SET_COLUMNS
    )


class _Region:
    """A region that fits in one task. Sets are stored as bitsets, with one bit per element shared by two or more."""

    def __init__(self, members: pa.Table, settings: JoinSettings) -> None:
        self.settings = settings
        self.ids, self.copies, self.sizes, self.skip = (
            members[name].to_numpy() for name in (*_SET_COLUMNS[:3], "skip")
        )
        self.elements = _build_bitsets(members["shingles"])
        self.earlier = _build_bitsets(members["earlier"])
        self.links = np.zeros((len(self.ids), len(self.ids)), bool)

    def join(self) -> pa.Table:
        all_rows = np.arange(len(self.ids))
        self._join(all_rows, all_rows)
        adjacency = self.links | self.links.T
        matched = np.flatnonzero(adjacency.any(axis=1))
        n_links = np.array(
            [self.copies[adjacency[row]].sum() for row in matched], np.int64
        )
        return pa.table(
            {
                "set_id": self.ids[matched],
                "root": self._roots(adjacency, matched)[matched],
                "n_links": n_links,
            }
        )

    def _join(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Find matches between ``rows`` and ``candidates`` by recursively partitioning them into cells."""
        if len(rows) <= _LEAF_SETS:
            return self._compare(rows, candidates)
        pivots = rows[:: len(rows) // PIVOTS][:PIVOTS]
        row_dist, cand_dist = (
            np.array([self._distances(pivot, sets) for pivot in pivots])
            for sets in (rows, candidates)
        )
        nearest_cells = row_dist.argmin(axis=0)
        radius = self.settings.radius
        for cell in np.unique(nearest_cells):
            in_cell = nearest_cells == cell
            in_window = cand_dist[cell] <= np.minimum(
                cand_dist.min(axis=0) + 2 * radius,
                row_dist[cell, in_cell].max() + radius,
            )
            join_cell = (
                self._join if 4 * in_cell.sum() <= 3 * len(rows) else self._compare
            )
            join_cell(rows[in_cell], candidates[in_window])

    def _compare(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Compare pairs directly. Each pair occurs in both orders, so only compare from the higher row index."""
        for row in rows.tolist():
            eligible = candidates[
                (candidates < row) & (self.skip[candidates] & self.skip[row] == 0)
            ]
            eligible = eligible[
                ~(self.earlier[eligible] & self.earlier[row]).any(axis=1)
            ]
            overlaps, unions = self._measure(row, eligible)
            self.links[row, eligible] = 100 * overlaps >= self.settings.percent * unions

    def _measure(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        overlaps = np.bitwise_count(self.elements[candidates] & self.elements[row]).sum(
            axis=1, dtype=np.int64
        )
        overlaps[candidates == row] = self.sizes[row]
        return overlaps, self.sizes[candidates] - overlaps + self.sizes[row]

    def _distances(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return 1 - np.divide(*self._measure(row, candidates))

    def _roots(self, adjacency: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """Find the smallest id in each matched set's connected component, using breadth-first search."""
        roots = self.ids.copy()
        unvisited = np.ones(len(self.ids), bool)
        for row in matched[np.argsort(self.ids[matched])].tolist():
            frontier = [row] if unvisited[row] else []
            while len(frontier):
                roots[frontier], unvisited[frontier] = self.ids[row], False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        return roots


def _build_bitsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode each list as a row of 64-bit words, with one bit per value that occurs in at least two lists."""
    offsets, values = arrays.list_buffers(lists)
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[codes]
    rows = arrays.counts_to_segment_ids(np.diff(offsets))[is_shared]
    bits = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    bitsets = np.zeros((len(offsets) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        rows * bitsets.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitsets
