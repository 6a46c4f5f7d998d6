"""Queries on dimension snapshots and the SCD Type 2 history built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import format_timestamp_columns, union_all
from feedworks.functions.times import timestamp_literal
from feedworks.operators import hierarchy, history, intervals, snapshots
from feedworks.operators.history import LINEAGE_COLUMNS, VALIDITY_COLUMNS
from feedworks.plans import dimension_load as jobs
from feedworks.plans.priming import prime_dimensions
from feedworks.scratch import Scratch, new_warehouse
from feedworks.sinks.tables import VersionedTable
from feedworks.sources import archives
from feedworks.sources.tables import SCHEMAS, read_staged, read_table

# Snapshots continue to arrive after the other inputs end, so these queries run at month end.
MONTH_END = date(2024, 3, 31)
RUN_TIMES = (
    datetime(2024, 3, 19, 4),
    datetime(2024, 3, 23, 4),
    datetime(2024, 3, 31, 4),
)
SHORT_REPORT_ROWS = 100_000


def _new_store(spark: SparkSession) -> jobs.HistoryStore:
    return jobs.HistoryStore(spark, new_warehouse(spark))


def _accepted_snapshots(members: DataFrame) -> DataFrame:
    return Scratch(members.sparkSession).keep(
        snapshots.get_accepted_snapshots(snapshots.validate_bundles(members))
    )


def _read_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    members = read_staged(spark, folder, "snapshot")
    return snapshots.snapshot_rows(members, _accepted_snapshots(members))


def dimension_load(
    spark: SparkSession, folder: str, run_date: date = MONTH_END
) -> DataFrame:
    """Load the snapshot archives, and return all row versions from the eight dimension tables."""
    store = _new_store(spark)
    jobs.load_dimensions(read_table(spark, folder, "bundle_files"), store, run_date)
    return format_timestamp_columns(store.read().drop(*LINEAGE_COLUMNS))


def dimension_late_snapshot(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Seed the history, load the snapshots available at each run time, and return the state after each run."""
    store = _new_store(spark)
    scratch = Scratch(spark)
    bundle_files = read_table(spark, folder, "bundle_files")
    prime_dimensions(
        read_staged(spark, folder, "history"), store, run_times[0].date(), tidy=True
    )
    states = []
    for run_time in run_times:
        available_bundles = bundle_files.filter(
            F.col("arrived_ts") < timestamp_literal(run_time)
        )
        jobs.load_dimensions(available_bundles, store, run_time.date(), align=False)
        states.append(
            scratch.keep(
                store.read()
                .drop(*LINEAGE_COLUMNS)
                .select(F.lit(run_time.date()).alias("run_dt"), "*")
            )
        )
    return format_timestamp_columns(union_all(states)).distinct()


def snapshot_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshot archives with their marker file status, superseded flag and processing order."""
    return snapshots.snapshot_ledger(read_table(spark, folder, "bundle_files"))


def tar_lines(
    spark: SparkSession, folder: str, run_date: date = MONTH_END
) -> DataFrame:
    """Return the numbered lines of all tar.gz members. Unreadable archives are recorded as findings."""
    unpacked = archives.unpack_tars(read_table(spark, folder, "bundle_files"))
    _new_store(spark).findings.record(archives.unreadable_archives(unpacked), run_date)
    return archives.member_lines(archives.readable_members(unpacked))


def sidecar_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unpacked snapshot file's row count with the expected count in its sidecar."""
    return snapshots.check_sidecar_row_counts(read_staged(spark, folder, "snapshot"))


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each unpacked snapshot as accepted, rejected, superseded or blocked by a rejected snapshot."""
    validation_results = snapshots.validate_bundles(
        read_staged(spark, folder, "snapshot")
    )
    return validation_results.select(
        "bundle", "source_cd", "stamp", "missing_members", "sidecar_faults", "verdict"
    )


def snapshot_rows(
    spark: SparkSession, folder: str, run_date: date = MONTH_END
) -> DataFrame:
    """Return keyed rows from accepted snapshots, quarantining malformed lines and reporting key conflicts."""
    return jobs.stage_snapshots(
        read_staged(spark, folder, "snapshot"),
        _new_store(spark),
        run_date,
        Scratch(spark),
    )


def creative_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Return creatives from accepted snapshots, denormalized with their positions and their campaign's sites."""
    members = read_staged(spark, folder, "snapshot")
    return snapshots.flatten_creatives(
        members, _accepted_snapshots(members).select("bundle", "source_cd", "stamp")
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Detect inserted, updated and deleted dimension rows between consecutive accepted snapshots."""
    return history.detect_snapshot_changes(_read_snapshot_rows(spark, folder))


def history_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 history from accepted snapshots without repairing false deletes."""
    trace = history.trace_versions(_read_snapshot_rows(spark, folder), repair=False)
    return format_timestamp_columns(history.versions(trace).drop(*LINEAGE_COLUMNS))


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 history, keeping a version open when its key is missing from a single snapshot."""
    return format_timestamp_columns(
        history.versions(
            history.trace_versions(_read_snapshot_rows(spark, folder))
        ).drop(*LINEAGE_COLUMNS)
    )


def dimension_orphan_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a version references a parent that is missing from the repaired history."""
    versions = history.versions(
        history.trace_versions(_read_snapshot_rows(spark, folder))
    ).drop(*LINEAGE_COLUMNS)
    return format_timestamp_columns(
        hierarchy.find_orphan_periods(Scratch(spark).keep(versions))
    )


def false_discontinuations(
    spark: SparkSession, folder: str, run_date: date = MONTH_END
) -> DataFrame:
    """Return versions incorrectly closed by an incomplete snapshot, and write a truncated report per dimension."""
    reopened_versions = Scratch(spark).keep(
        history.get_reopened_versions(
            history.trace_versions(_read_snapshot_rows(spark, folder))
        )
    )
    jobs.write_truncated_reports(
        reopened_versions, _new_store(spark), run_date, SHORT_REPORT_ROWS
    )
    return format_timestamp_columns(reopened_versions)


def campaign_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each source's latest accepted snapshot into the stored campaign history, and return the result."""
    target = VersionedTable(
        spark, f"{new_warehouse(spark)}/campaign_history", SCHEMAS["campaign_history"]
    )
    existing_history = read_table(spark, folder, "campaign_history")
    jobs.merge_campaign_history(
        existing_history, read_staged(spark, folder, "snapshot"), target
    )
    return format_timestamp_columns(target.current().read()).distinct()


def _build_primed_store(
    spark: SparkSession, folder: str, run_date: date
) -> jobs.HistoryStore:
    store = _new_store(spark)
    prime_dimensions(read_staged(spark, folder, "history"), store, run_date)
    return store


def dimension_history_load(
    spark: SparkSession, folder: str, run_date: date = MONTH_END
) -> DataFrame:
    """Seed the eight dimension tables from legacy history files, and return their rows."""
    return format_timestamp_columns(
        _build_primed_store(spark, folder, run_date).read().drop(*LINEAGE_COLUMNS)
    )


def creative_effective_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return open creative versions from the history files, aligned to start no earlier than their campaign."""
    history_rows = history.parse_history_files(
        read_staged(spark, folder, "history")
    ).rows
    return format_timestamp_columns(history.compute_creative_alignment(history_rows))


def history_retention_purge(
    spark: SparkSession, folder: str, as_of: date = MONTH_END
) -> DataFrame:
    """Seed the tables and purge closed versions past retention. Count kept and purged rows by source and dimension."""
    store = _build_primed_store(spark, folder, as_of)
    group_keys = ["source_cd", "dimension"]
    counts_before = Scratch(spark).keep(
        store.read().groupBy(*group_keys).agg(F.count("*").alias("rows_before"))
    )
    jobs.purge_closed_rows(store, as_of)
    agg_exprs = (
        F.count("*").alias("rows_kept"),
        F.min("discontinue_ts").alias("oldest_kept_end"),
    )
    counts_after = store.read().groupBy(*group_keys).agg(*agg_exprs)
    joined_counts = counts_before.join(counts_after, group_keys, "left").fillna(0)
    rows_purged = (F.col("rows_before") - F.col("rows_kept")).alias("rows_purged")
    return format_timestamp_columns(
        joined_counts.select(*group_keys, "rows_kept", rows_purged, "oldest_kept_end")
    )


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check campaign and insertion order history for overlaps, gaps, invalid intervals and multiple open rows."""

    def read_validity_intervals(
        table: str, dimension: str, key_column: str
    ) -> DataFrame:
        key_exprs = (
            F.lit(dimension).alias("dimension"),
            F.col(key_column).cast("string").alias("business_key"),
        )
        return (
            read_table(spark, folder, table)
            .distinct()
            .select(*key_exprs, *VALIDITY_COLUMNS)
        )

    campaigns = read_validity_intervals("campaign_history", "campaign", "campaign_id")
    orders = read_validity_intervals(
        "order_history", "insertion_order", "insertion_order_cd"
    )
    return intervals.find_integrity_violations(
        campaigns.union(orders), ["dimension", "business_key"]
    )


def campaign_order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's advertiser and reseller assignments with their validity intervals."""
    campaign_columns = ("campaign_id", "campaign_name", "insertion_order_cd")
    order_columns = ("owning_advertiser_cd", "reseller_name")
    campaigns = read_table(spark, folder, "campaign_history").select(
        *campaign_columns, *VALIDITY_COLUMNS
    )
    orders = read_table(spark, folder, "order_history").select(
        "insertion_order_cd", *order_columns, *VALIDITY_COLUMNS
    )
    periods = intervals.overlap_join(campaigns, orders, "insertion_order_cd")
    return format_timestamp_columns(
        periods.select(*campaign_columns, *order_columns, "valid_from", "valid_to")
    ).distinct()
