"""Join strategies for large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.evaluation import all_not_null
from feedworks.session import get_shuffle_partitions

BROADCAST_BYTES = 128 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64

# Many-to-one joins. Salts are hash-partitioned, so using several per partition balances the load.
HOT_ROWS = 10_000
MAX_HOT_VALUES = 1_000
_SALTS_PER_PARTITION = 4

# Many-to-many joins.
BLOCK_ROWS = 256
MAX_HOT_KEYS = 10_000
_BLOCK_COLUMNS = ("left_block", "right_block")


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Estimate the size of ``rows`` with one aggregation and return whether it is at most ``max_bytes``."""
    row_bytes = (
        F.octet_length(F.struct(*rows.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within ``max_bytes``. Otherwise the join shuffles.

    Use this when Spark cannot estimate the size, such as for a lookup parsed from a table of files.
    """
    return F.broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def splittable(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed DataFrame.

    Spark would reuse the aggregate's partitioning for the join, but adaptive query execution (AQE) can only split
    a skewed partition if both sides come directly from a shuffle. The hint reshuffles the smaller side.
    """
    return aggregated.hint("rebalance")


def build_hot_key_predicate(
    rows: DataFrame, key: str, hot_rows: int = HOT_ROWS
) -> Column | None:
    """Build a predicate matching ``key`` values with more than ``hot_rows`` rows, or return None if there are none.

    A frequent-items sketch finds the values in one pass without a shuffle, and at most ``MAX_HOT_VALUES``
    are collected to the driver. The estimate only affects data distribution, never the join result.
    """
    return _build_frequent_key_predicate(
        rows.filter(all_not_null([key])), F.col(key), hot_rows
    )


def _build_frequent_key_predicate(
    rows: DataFrame, key: Column, hot_rows: int
) -> Column | None:
    top_counts = (
        rows.select(key.alias("key"))
        .agg(F.expr(f"approx_top_k(key, {MAX_HOT_VALUES})"))
        .first()[0]
    )
    hot_values = [value for value, count in top_counts if count > hot_rows]
    return key.isin(hot_values) if hot_values else None


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], is_hot_key: Column | None
) -> DataFrame:
    """Left join deduplicated ``rows`` to a large ``lookup`` with few rows per key, salting the hot keys.

    Rows matching ``is_hot_key`` are distributed across all partitions, and their lookup rows are replicated per salt.
    """
    if is_hot_key is None:
        return rows.join(lookup, list(key), "left")
    num_salts = F.when(
        is_hot_key, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, "salt"], "left").drop("salt")


def hybrid_broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    is_hot_key: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows``, which may contain duplicates, to a large ``lookup`` with one row per key.

    Hash-based salting cannot separate duplicates, so hot keys use a broadcast join and only the remaining
    rows are shuffled. ``build_hot_key_predicate`` caps the number of hot keys, which bounds the broadcast.
    """
    if is_hot_key is None:
        return rows.join(lookup, key, how)
    shuffle_joined = rows.filter(~is_hot_key).join(lookup, key, how)
    return shuffle_joined.union(
        rows.filter(is_hot_key).join(F.broadcast(lookup.filter(is_hot_key)), key, how)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join potentially skewed ``rows`` to a ``lookup`` of any size with one row per key.

    A lookup that fits within ``max_bytes`` is broadcast. Larger ones use ``hybrid_broadcast_join``, where keys
    containing nulls can also be hot. Only hashes of the hot keys are collected, so key length does not matter.
    """
    if fits_broadcast(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), list(key), how)
    return hybrid_broadcast_join(
        rows,
        lookup,
        list(key),
        _build_frequent_key_predicate(rows, F.xxhash64(*key), HOT_ROWS),
        how,
    )


def block_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    keep_unmatched: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Perform a many-to-many equi-join, distributing each hot key's matches across tasks.

    AQE sizes tasks by join input, so it does not help when only the output is large.
    Each side of a hot key is therefore salted into blocks of about ``block_rows`` rows, and each pair
    of left and right blocks gets its own join key. The result equals a plain inner join, or a left
    join with ``keep_unmatched``. Duplicate rows hash to the same block, so deduplicate the inputs first.
    """
    # Spark would infer these null filters only for the join, preventing reuse of the inputs for the block counts.
    right = right.filter(all_not_null(key))
    left = left if keep_unmatched else left.filter(all_not_null(key))
    block_counts = F.broadcast(_count_hot_key_blocks(left, right, key, block_rows))
    salted_left = _salt_and_replicate(
        left, block_counts, key, own="left", other="right"
    )
    salted_right = _salt_and_replicate(
        right, block_counts, key, own="right", other="left"
    ).withColumn("is_match", F.lit(True))
    joined = salted_left.join(
        salted_right, [*key, *_BLOCK_COLUMNS], "left" if keep_unmatched else "inner"
    )
    if keep_unmatched:
        # A key with multiple right blocks always has matches, so drop unmatched rows caused by empty blocks.
        joined = joined.filter("is_match OR coalesce(right_blocks, 1) = 1")
    return joined.select(
        *left.columns, *(name for name in right.columns if name not in key)
    )


def _count_hot_key_blocks(
    left: DataFrame, right: DataFrame, key: Sequence[str], block_rows: int
) -> DataFrame:
    """Return per-side block counts for at most ``MAX_HOT_KEYS`` keys, which bounds the broadcast size.

    All other keys are joined unsalted. Each accounts for less than ``1 / MAX_HOT_KEYS`` of the work.
    """
    hot_key = F.struct(*key).alias("hot_key")
    tagged_keys = left.select(hot_key, F.lit("left").alias("side")).union(
        right.select(hot_key, F.lit("right"))
    )
    block_count_exprs = (
        F.expr(
            f"int(greatest(ceil(count_if(side = '{side}') / {block_rows}), 1)) AS {side}_blocks"
        )
        for side in ("left", "right")
    )
    num_block_pairs = F.expr("bigint(left_blocks) * right_blocks")
    return (
        tagged_keys.groupBy("hot_key")
        .agg(*block_count_exprs)
        .filter(num_block_pairs > 1)
        .orderBy(num_block_pairs.desc(), "hot_key")
        .limit(MAX_HOT_KEYS)
    )


def _salt_and_replicate(
    rows: DataFrame,
    block_counts: DataFrame,
    key: Sequence[str],
    *,
    own: str,
    other: str,
) -> DataFrame:
    """Hash each row into a block on its own side and replicate it for every block on the other side."""
    own_blocks, other_blocks = (
        F.expr(f"coalesce({side}_blocks, 1)") for side in (own, other)
    )
    salted_rows = rows.join(
        block_counts, F.struct(*key) == F.col("hot_key"), "left"
    ).select(
        "*",
        F.pmod(F.xxhash64(*rows.columns), own_blocks).cast("int").alias(f"{own}_block"),
        F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(f"{other}_block"),
    )
    return salted_rows.drop("hot_key", f"{own}_blocks").repartition(
        get_shuffle_partitions(rows.sparkSession), *key, *_BLOCK_COLUMNS
    )


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows that match on ``key`` and inserting the rest."""
    return target.join(changes.select(*key), list(key), "left_anti").unionByName(
        changes.select(*target.columns)
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Update ``update_columns`` in ``target`` from ``source`` rows matching on ``key``, like SQL's ``UPDATE ... FROM``.

    Null keys never match, but null values are assigned. The added ``is_updated`` column marks changed rows.
    Source rows are deduplicated, and conflicting values for a key raise ``ValueError``.
    """
    if set(key) & set(update_columns):
        raise ValueError(
            "An update that assigns its own key columns could not be repeated."
        )
    new_values = F.struct(
        *(
            F.col(name).cast(target.schema[name].dataType).alias(name)
            for name in update_columns
        )
    )
    updates = (
        source.filter(all_not_null(key))
        .select(*key, new_values.alias("new_values"))
        .distinct()
    )
    if (
        conflicting_key := updates.groupBy(*key)
        .count()
        .filter("count > 1")
        .drop("count")
        .first()
    ):
        raise ValueError(
            f"The source gives different values for {conflicting_key.asDict()}."
        )
    # Structs compare nulls as equal.
    is_updated = (F.col("new_values") != F.struct(*update_columns)).eqNullSafe(True)
    assignments = {
        name: F.when(is_updated, F.col("new_values")[name]).otherwise(F.col(name))
        for name in update_columns
    }
    joined = lookup_join(target, updates, key, "left")
    return joined.withColumns(assignments | {"is_updated": is_updated}).select(
        *target.columns, "is_updated"
    )
