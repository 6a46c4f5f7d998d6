"""Queries that replay an input table through a streaming job in micro-batches and return the output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedworks.frames import format_timestamp_columns
from feedworks.operators.history import LINEAGE_COLUMNS
from feedworks.operators.optin import get_master_as_of
from feedworks.plans.event_load import EventInputs
from feedworks.queries import RUN_DATE
from feedworks.queries.shopping import read_shopping_tables
from feedworks.scratch import Scratch, new_warehouse
from feedworks.sources.tables import read_staged, read_table
from feedworks.streaming import runner
from feedworks.streaming.agencies import AgencyRefresh
from feedworks.streaming.dimensions import ContinuousHistory
from feedworks.streaming.events import (
    ContinuousFact,
    DayCompleteness,
    HourlyDelivery,
    WinningManifests,
)
from feedworks.streaming.optin import ContinuousVendorList
from feedworks.streaming.shopping import ContinuousMatches


def _replay_as_stream(rows: DataFrame) -> DataFrame:
    return runner.replay(rows, Scratch(rows.sparkSession).folder("replay"))


def stream_manifest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream manifests and return the one that takes precedence for each feed-hour."""
    job = WinningManifests(spark, new_warehouse(spark))
    job.start(
        _replay_as_stream(read_table(spark, folder, "landing_files"))
    ).awaitTermination()
    return job.table.read()


def stream_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Stream manifests and return each day's delivered feed-hours and status."""
    job = DayCompleteness(spark, new_warehouse(spark))
    job.start(
        _replay_as_stream(read_table(spark, folder, "landing_files"))
    ).awaitTermination()
    return job.table.read()


def stream_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Stream manifests and return the daily fact table, restated for arbitrarily late arrivals."""
    inputs = EventInputs.from_tables(spark, folder)
    job = ContinuousFact(spark, new_warehouse(spark), lambda: inputs)
    job.start(_replay_as_stream(inputs.landing)).awaitTermination()
    return job.store.read_fact().drop("load_dt")


def stream_campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ad events and return hourly impressions and clicks per campaign."""
    job = HourlyDelivery(
        spark, new_warehouse(spark), lambda: read_table(spark, folder, "landing_files")
    )
    job.start(
        _replay_as_stream(read_table(spark, folder, "ad_events"))
    ).awaitTermination()
    return job.table.read()


def stream_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshot files and return the repaired history of the eight dimensions."""
    job = ContinuousHistory(spark, new_warehouse(spark))
    job.start(
        _replay_as_stream(read_staged(spark, folder, "snapshot"))
    ).awaitTermination()
    return format_timestamp_columns(job.table.read().drop(*LINEAGE_COLUMNS))


def stream_optin_list(
    spark: SparkSession, folder: str, master_date: date = RUN_DATE
) -> DataFrame:
    """Stream opt-in rules and return each agency's vendors."""
    master_df = get_master_as_of(
        read_table(spark, folder, "agency_master"), master_date
    )
    job = ContinuousVendorList(spark, new_warehouse(spark), master_df)
    job.start(
        _replay_as_stream(read_table(spark, folder, "optin_rules"))
    ).awaitTermination()
    return job.table.read()


def stream_agency_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream daily agency master snapshots and return each rule's agencies with their coverage start dates."""
    job = AgencyRefresh(
        spark, new_warehouse(spark), read_table(spark, folder, "optin_rules")
    )
    master_df = read_table(spark, folder, "agency_master")
    runner.replay_by_day(
        master_df, "snapshot_dt", Scratch(spark).folder("replay"), job.start
    )
    return job.details.read()


def stream_shopping_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream searches and offers and return each carrier's lowest fare per search."""
    job = ContinuousMatches(spark, new_warehouse(spark))
    job.start(
        *map(_replay_as_stream, read_shopping_tables(spark, folder))
    ).awaitTermination()
    return job.table.read()
