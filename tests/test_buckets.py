from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from feedworks.plans.dimension_load import HistoryStore, load_dimensions
from feedworks.sinks.buckets import ROWS_PER_BUCKET, BucketLayout
from tests.stories import apply_snapshots_sequentially
from tests.support import row_multiset, configured, stopped_before
from tests.test_dimension_load import read_stored_history, scenario_inbox

TODAY = date(2024, 3, 31)


def iter_file_scans(node, is_shuffled=False):
    """Yield each file scan in a physical plan and whether its output is shuffled."""
    if node.nodeName().startswith("Scan parquet"):
        yield node, is_shuffled
    children = node.children()
    for index in range(children.size()):
        yield from iter_file_scans(
            children.apply(index), is_shuffled or node.nodeName() == "Exchange"
        )


def physical_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def is_history_scan(scan):
    """Return whether the scan reads a history table, the run's copy of the history tables, or a trace."""
    columns = set(scan.relation().schema().fieldNames())
    return bool(columns & {"key_buckets", "is_last"}) or (
        "opened_stamp" in columns and "dimension" not in columns
    )


@pytest.fixture
def as_if_large(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_bucketed_write_appends_or_overwrites_without_leaving_catalog_tables(
    spark, tmp_path
):
    layout = BucketLayout(["key"], 4)
    path = str(tmp_path / "it's a folder")
    df = spark.range(6).selectExpr("nullif(id, 0) AS key", "'a' AS run")
    for append in (False, True):
        layout.write(df, path, partition_by=["run"], append=append)
    counts_df = layout.read(spark, f"{path}/run=a", "key bigint").groupBy("key").count()
    assert [
        is_shuffled for _, is_shuffled in iter_file_scans(physical_plan(counts_df))
    ] == [False]
    assert row_multiset(counts_df) == row_multiset(
        [(key, 2) for key in (None, 1, 2, 3, 4, 5)]
    )
    layout.write(df.selectExpr("key", "'b' AS run"), path, partition_by=["run"])
    assert row_multiset(spark.read.parquet(path), "run") == row_multiset([("b",)] * 6)
    assert spark.sql("SHOW TABLES LIKE 'feedworks_*'").isEmpty()


def test_materializes_empty_dataframe(spark, scratch):
    assert (
        BucketLayout(["id"], 2)
        .keep(spark.range(0), scratch)
        .groupBy("id")
        .count()
        .isEmpty()
    )


def test_bucket_count_doubles_as_row_count_grows(spark):
    bucket_counts = [
        BucketLayout.sized(spark, ["id"], scale * ROWS_PER_BUCKET).number
        for scale in (1000, 1024, 1025, 10**6)
    ]
    assert bucket_counts == [1024, 1024, 2048, 65536]


def test_in_order_load_does_not_shuffle_open_rows(
    spark, warehouse, as_if_large, monkeypatch
):
    store, plans = HistoryStore(spark, warehouse), []
    load_dimensions(scenario_inbox(spark, 0, 1), store, TODAY)
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_plan)
        load_dimensions(scenario_inbox(spark, 2), store, TODAY)
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially(range(3))[0]
    )

    history_scans = [
        (scan, is_shuffled)
        for plan in plans
        for scan, is_shuffled in iter_file_scans(plan)
        if is_history_scan(scan)
    ]
    assert sum(scan.bucketedScan() for scan, _ in history_scans) >= 5
    # Only the day's changes (closed or reopened versions) may be shuffled.
    for filters in (
        scan.dataFilters().toString()
        for scan, is_shuffled in history_scans
        if is_shuffled
    ):
        assert re.search(
            r"isnotnull\(absent_stamp|NOT \(.*9999-12-31\)|NOT \(closed_by#\d+ = none",
            filters,
        ), filters


def test_retry_reuses_bucket_layout_of_failed_attempt(
    spark, warehouse, as_if_large, monkeypatch
):
    store = HistoryStore(spark, warehouse)
    load_dimensions(scenario_inbox(spark, 0, 2), store, TODAY)
    with stopped_before("loads"):
        load_dimensions(scenario_inbox(spark, 3), store, TODAY)
    monkeypatch.setattr(
        BucketLayout, "sized", lambda spark, key, rows: BucketLayout(key, 3)
    )
    load_dimensions(scenario_inbox(spark, 1, 3), store, TODAY)
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially(range(4))[0]
    )
