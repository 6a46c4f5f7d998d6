"""Queries on manifests and data files in the landing store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import audit, manifests
from feedworks.plans.event_load import FactStore, catch_up_day_control
from feedworks.queries import RUN_DATE
from feedworks.scratch import new_warehouse
from feedworks.sources.tables import read_staged, read_table


def parsed_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed manifests with feed, date, hour and stamp parsed from their file names."""
    return manifests.parse_manifests(read_table(spark, folder, "landing_files"))


def manifest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List all manifests with their date and hour, flagging those superseded by a resend."""
    return manifests.manifest_ledger(parsed_manifests(spark, folder))


def manifest_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the data files referenced by non-superseded manifests, with their arrival status."""
    return manifests.data_files(
        parsed_manifests(spark, folder), read_table(spark, folder, "landing_files")
    )


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered feed-hours, missing feed-hours and load order for each day."""
    return manifests.with_completeness_status(
        manifests.summarize_delivered_hours(parsed_manifests(spark, folder))
    )


def day_control_catchup(
    spark: SparkSession,
    folder: str,
    first_run: date = date(2024, 3, 1),
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Catch up the day control table over a range of daily runs, and return the dates selected by each run."""
    store = FactStore(spark, new_warehouse(spark))
    return catch_up_day_control(
        read_table(spark, folder, "landing_files"), store, first_run, last_run
    )


def late_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifests that arrived after their day's load deadline."""
    return manifests.late_manifests(parsed_manifests(spark, folder))


def file_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each manifest and data file as due, waiting, superseded or unlisted, and include its row count."""
    events, labels = (
        read_table(spark, folder, name).select("file_path")
        for name in ("ad_events", "auction_labels")
    )
    return manifests.classify_files(
        read_table(spark, folder, "landing_files"), events.union(labels)
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the impression count reported by the ad servers for each day that has a manifest."""
    days = (
        manifests.filter_valid_names(parsed_manifests(spark, folder))
        .select("transaction_dt")
        .distinct()
    )
    return audit.with_control_totals(days, read_staged(spark, folder, "report"))
