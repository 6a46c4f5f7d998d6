"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import splittable
from feedworks.scratch import Scratch

EDGES_PER_TASK = 250_000


def connected_components(
    input_edges: DataFrame, workspace: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` must have two non-null columns of the same orderable type. No step increases the edge
    count, neighbours are only ever aggregated to their minimum, and the number of iterations is logarithmic
    in the component size. Each iteration is materialized.
    """
    node_pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = node_pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    while True:
        edges = workspace.keep(edges.distinct())
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        edges = edges.coalesce(num_partitions)
        if _is_star_forest(edges):
            return edges
        join_strategy = F.broadcast if num_partitions == 1 else splittable
        edges = _large_star(_small_star(edges, join_strategy), join_strategy)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    return (
        endpoints.groupBy("node")
        .agg(F.expr("min(end) = 0 AND count(*) > 1").alias("open"))
        .filter("open")
        .count()
        == 0
    )


def _small_star(
    edges: DataFrame, join_strategy: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return edges.join(join_strategy(min_neighbours), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _large_star(
    edges: DataFrame, join_strategy: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return edges.join(join_strategy(min_neighbours), "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
