from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from feedworks.operators import joins
from feedworks.operators.ordering import with_row_numbers
from tests.support import row_multiset, configured, make_df


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [2, 100])
def test_block_salted_join_matches_plain_join(spark, monkeypatch, how, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    rng = Random(1)

    def make_skewed_df(value_col, keys):
        rows = [(rng.choice(keys), rng.choice(["a", "a", None]), i) for i in range(80)]
        return make_df(spark, f"k int, j string, {value_col} int", rows)

    left = make_skewed_df("l", [1, 1, 1, 2, 3, 4, None])
    right = make_skewed_df("r", [1, 1, 1, 1, 1, 2, 3, 5, None])
    joined_df = joins.block_salted_join(
        left, right, ["k", "j"], keep_unmatched=how == "left", block_rows=2
    )
    assert row_multiset(joined_df) == row_multiset(left.join(right, ["k", "j"], how))


def test_block_salted_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(400).select((F.col("id") * 0).alias("k"), F.col("id").alias(name))
        for name in "lr"
    )
    partition_counts_df = (
        joins.block_salted_join(left, right, ["k"], block_rows=20)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("max_hot_values", [1, 100])
def test_salted_and_hybrid_broadcast_joins_match_plain_joins(
    spark, monkeypatch, max_hot_values
):
    monkeypatch.setattr(joins, "MAX_HOT_VALUES", max_hot_values)
    df = make_df(spark, "n int, k int", enumerate([1, 2, 3, None] * 9 + [4, 5]))
    lookup_df = make_df(
        spark,
        "k int, v string",
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (6, "e"), (None, "f")],
    )
    is_hot_key = joins.build_hot_key_predicate(df, "k", hot_rows=2)
    assert df.filter(is_hot_key).count() == 9 * min(max_hot_values, 3)
    assert row_multiset(
        joins.salted_join(df, lookup_df, ["k"], is_hot_key)
    ) == row_multiset(df.join(lookup_df, "k", "left"))
    assert row_multiset(
        joins.hybrid_broadcast_join(df, lookup_df, "k", is_hot_key)
    ) == row_multiset(df.join(lookup_df, "k"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_does_not_shuffle_hot_or_null_keys(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    df = spark.range(0, 2400, numPartitions=8).selectExpr(
        "array(0, NULL, id)[id % 3] AS k", "'a' AS j"
    )
    lookup_df = spark.range(1200).selectExpr("id AS k", "'a' AS j", "-id AS v")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(df, lookup_df, ["k", "j"], how, max_bytes=0)
        joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert row_multiset(row[:3] for row in joined_rows) == row_multiset(
        df.join(lookup_df, ["k", "j"], how)
    )
    assert set(
        row_multiset((row.k, row.task) for row in joined_rows if not row.k).values()
    ) == {100}


def test_hot_key_predicate_is_none_for_uniform_or_empty_input(spark):
    assert (
        joins.build_hot_key_predicate(spark.range(100_000), "id", hot_rows=100) is None
    )
    assert joins.build_hot_key_predicate(spark.range(0), "id") is None


def test_aqe_skew_join_requires_splittable_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    counts_df = df.groupBy("k").count()

    def uses_skew_join(right):
        joined_df = df.join(right, "k", "left").agg(F.max("id"), F.max("count"))
        joined_df.collect()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, low_threshold_conf):
        assert (
            uses_skew_join(counts_df),
            uses_skew_join(joins.splittable(counts_df)),
        ) == (False, True)


def test_broadcasts_only_within_size_limit(spark):
    df = make_df(spark, "value string", [("x" * 1000,)] * 10)
    assert joins.broadcast_if_small(df, max_bytes=5_000) is df
    assert joins.fits_broadcast(df, max_bytes=20_000)
    assert joins.fits_broadcast(df.limit(0), max_bytes=0)


def test_row_numbers_are_consecutive_across_range_partitions(spark, scratch):
    values = Random(2).sample(range(100_000), 5_000)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(
            make_df(spark, "n int", [(value,) for value in values]),
            ["n"],
            "place_no",
            scratch,
        )
    assert len(numbered_df.inputFiles()) > 1
    assert row_multiset(numbered_df) == row_multiset(
        (value, row_number) for row_number, value in enumerate(sorted(values), start=1)
    )
