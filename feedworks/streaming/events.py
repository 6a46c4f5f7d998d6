"""Streaming jobs for manifests and ad events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.functions.times import epoch_hour
from feedworks.operators import facts, manifests
from feedworks.operators.manifests import FEED_HOUR_KEY
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans.event_load import EventInputs, FactStore, LoadRun
from feedworks.scratch import Scratch
from feedworks.sinks.tables import (
    TableChange,
    DatePartitionedTable,
    Table,
    write_together,
)
from feedworks.sources.feeds import EVENTS
from feedworks.streaming import runner

_FEED_HOUR_SCHEMA = "feed string, transaction_dt date, transaction_hour int"
_HOUR_SCHEMA = "hour_start timestamp_ntz, campaign_id bigint, event_rows bigint, impressions bigint, clicks bigint"
_COUNTED_FILE_SCHEMA = "file_path string, event_dt date, run string, is_counted boolean"
_LISTING_SCHEMA = "manifest_name string, arrived_ts timestamp_ntz, file_path string, transaction_dt date"
_HOUR_MEASURES = ("event_rows", "impressions", "clicks")
_MONTH_PARTITIONING = {"month": "trunc(transaction_dt, 'month')"}


class WinningManifests(runner.StreamJob):
    """Tracks the latest manifest for each feed-hour. State grows by 48 keys a day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            f"{_FEED_HOUR_SCHEMA}, manifest_name string, stamp bigint, versions bigint"
        )
        self.table = Table(spark, f"{root}/winners", schema, _MONTH_PARTITIONING)
        super().__init__(spark, root)

    def start(self, landing: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of landing files. The highest ``stamp`` is kept, regardless of arrival order."""
        latest = F.min_by(
            F.struct("manifest_name", "stamp"),
            F.struct(-F.col("stamp"), "manifest_name"),
        )
        by_feed_hour = manifests.filter_valid_names(
            manifests.parse_manifests(landing)
        ).groupBy(*FEED_HOUR_KEY)
        latest_df = by_feed_hour.agg(
            latest.alias("best"), F.count("*").alias("versions")
        ).select(*FEED_HOUR_KEY, "best.*", "versions")
        return runner.start(
            latest_df, self.apply_batch, self.root, mode="update", every=every
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.table.upserted(rows, FEED_HOUR_KEY).write()


class DayCompleteness(runner.StreamJob):
    """Tracks each day's delivered feed-hours and completeness status. State is one bitmask per day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(
            spark, f"{root}/days", "transaction_dt date, feed_hours int, status string"
        )
        super().__init__(spark, root)

    def start(self, landing: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on landing files in complete mode, since a new day changes the status of other days."""
        days_df = manifests.summarize_delivered_hours(
            manifests.parse_manifests(landing)
        )
        return runner.start(
            days_df, self.apply_batch, self.root, mode="complete", every=every
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.table.replace(manifests.with_completeness_status(rows))


class HourlyDelivery(runner.StreamJob):
    """Aggregates impressions and clicks by campaign and hour over the files listed in the latest manifests.

    ``read_landing`` is called on every batch. File listings are persisted, and a day's manifests are reread
    only if the name or arrival time of one of its latest manifests has changed.

    Subtotals are stored for every file, listed or not. They are read only to add them to the totals when the file
    becomes listed, or to subtract them when it no longer is. Events that arrive before their manifest are therefore
    counted by the first batch after it arrives, and a redelivered hour replaces the previous version.
    For idempotency, each day's totals store the ID of the last batch applied to them.
    """

    def __init__(
        self, spark: SparkSession, root: str, read_landing: Callable[[], DataFrame]
    ) -> None:
        day_partitioning = {"event_dt": "date(hour_start)"}
        self.read_landing = read_landing
        self.table = Table(
            spark,
            f"{root}/hours",
            f"{_HOUR_SCHEMA}, batch_id bigint",
            day_partitioning,
            bookkeeping=["batch_id"],
        )
        self.file_hours = Table(
            spark,
            f"{root}/file_hours",
            f"file_path string, {_HOUR_SCHEMA}",
            day_partitioning | {"run": "''"},
        )
        self.files = Table(
            spark, f"{root}/files", _COUNTED_FILE_SCHEMA, day_partitioning
        )
        self.listings = DatePartitionedTable(
            spark, f"{root}/listings", _LISTING_SCHEMA, "transaction_dt"
        )
        super().__init__(spark, root)

    def start(self, events_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of events."""
        return runner.start(
            EVENTS.complete_rows(events_df), self.apply_batch, self.root, every=every
        )

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        group_cols = (
            epoch_hour(F.col("date_time")).alias("hour_start"),
            F.col("line_item_id").alias("campaign_id"),
        )
        return scratch.keep(
            rows.groupBy("file_path", *group_cols).agg(
                F.count("*").alias("event_rows"), *facts.count_event_exprs()
            )
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        rows = rows.withColumns(
            {
                "event_dt": F.expr("date(hour_start)"),
                "run": F.lit(runner.batch_name(batch_id)),
            }
        )
        files_df = scratch.keep(self._signed_files(rows, runner.batch_name(batch_id)))
        changed_files_df = files_df.filter("sign != 0")
        partitions = self.file_hours.partitions_of(changed_files_df)
        existing_df = self.table.read({(day,) for day, _ in partitions}, placed=True)
        pending_days = sorted(
            {day for day, _ in partitions}
            - collect_distinct_dates(
                existing_df.filter(F.col("batch_id") == batch_id), "event_dt"
            )
        )

        previous_subtotals_df = self.file_hours.read(
            [
                partition
                for partition in partitions
                if partition[1] != runner.batch_name(batch_id)
            ],
            placed=True,
        )
        subtotals_df = previous_subtotals_df.unionByName(rows).join(
            changed_files_df, ["file_path", "event_dt", "run"]
        )
        group_cols = ("event_dt", "hour_start", "campaign_id")
        delta_df = subtotals_df.selectExpr(
            *group_cols, *(f"sign * {name}" for name in _HOUR_MEASURES)
        )
        combined_df = existing_df.select(*group_cols, *_HOUR_MEASURES).union(delta_df)
        by_hour = combined_df.filter(F.col("event_dt").isin(pending_days)).groupBy(
            *group_cols
        )
        totals_df = by_hour.agg(
            *(F.sum(name).alias(name) for name in _HOUR_MEASURES)
        ).filter("event_rows > 0")
        write_together(
            TableChange(
                self.table,
                totals_df.withColumn("batch_id", F.lit(batch_id)),
                list(zip(pending_days)),
            ),
            TableChange(self.file_hours, rows, []),
        )
        changed_days_df = (
            changed_files_df.select("event_dt")
            .union(rows.select("event_dt"))
            .distinct()
        )
        self.files.replace(files_df.join(changed_days_df, "event_dt", "left_semi"), [])

    def _signed_files(self, rows: DataFrame, run: str) -> DataFrame:
        """Return existing and new files with a ``sign``: 1 to add to the totals, -1 to subtract, 0 if unchanged."""
        landing = self.read_landing()
        self._update_listings(landing)
        listed_df = self.listings.read().join(
            landing.select("path"), F.expr("file_path = path"), "left_semi"
        )
        paths_df = listed_df.selectExpr("file_path", "true AS present").distinct()
        new_files_df = rows.selectExpr(
            "file_path", "event_dt", "run", "false AS was_counted"
        ).distinct()
        existing_df = self.files.read().filter(F.col("run") != run)
        files_df = (
            new_files_df.union(existing_df)
            .join(paths_df, "file_path", "left")
            .fillna(False, "present")
        )
        return files_df.selectExpr(
            "*", "present AS is_counted", "int(present) - int(was_counted) AS sign"
        )

    def _update_listings(self, landing: DataFrame) -> None:
        """Refresh the file listings for days where a latest manifest was added, changed or removed."""

        def get_latest_event_manifests(manifests_df: DataFrame) -> DataFrame:
            return manifests.get_latest_manifests(
                manifests_df.filter(F.col("feed") == EVENTS.name)
            )

        key_cols = ["transaction_dt", "manifest_name", "arrived_ts"]
        latest_df = get_latest_event_manifests(
            manifests.parse_manifests(landing)
        ).selectExpr(*key_cols, "false AS is_stored")
        by_manifest = latest_df.union(
            self.listings.read().selectExpr(*key_cols, "true")
        ).groupBy(*key_cols)
        unmatched_df = by_manifest.agg(
            F.expr("min(is_stored) = max(is_stored) AS is_unmatched")
        ).filter("is_unmatched")
        if days := sorted(collect_distinct_dates(unmatched_df, "transaction_dt")):
            self.listings.replace_days(
                manifests.explode_file_paths(
                    get_latest_event_manifests(
                        manifests.parse_manifests_for_days(landing, days)
                    )
                ),
                days,
            )


class ContinuousFact(runner.StreamJob):
    """Loads a day once a later day arrives, and rebuilds it whenever the latest manifest for any hour changes.

    A redelivered hour replaces the previous version, so running totals would be incorrect. Instead, received
    manifests are stored in a table and each batch rebuilds the affected days. Data files, placements
    and lookups come from ``read_inputs``, which is called on each rebuild to pick up new arrivals.
    """

    def __init__(
        self, spark: SparkSession, root: str, read_inputs: Callable[[], EventInputs]
    ) -> None:
        schema = (
            f"manifest_name string, {_FEED_HOUR_SCHEMA}, stamp bigint, content string"
        )
        self.read_inputs = read_inputs
        self.store = FactStore(spark, root)
        self.seen = Table(spark, f"{root}/seen_manifests", schema, _MONTH_PARTITIONING)
        super().__init__(spark, root)

    def start(self, landing: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of landing files."""
        manifests_df = manifests.filter_valid_names(manifests.parse_manifests(landing))
        return runner.start(manifests_df, self.apply_batch, self.root, every=every)

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Rebuild the affected days, using the latest date seen as ``load_dt``.

        Only the manifest partitions for the batch's months and the latest month are read.
        """
        months = {(str(month),) for (month,) in self.seen.partitions_of(rows)} | set(
            self.seen.partitions()[-1:]
        )
        existing_df = (
            self.seen.read(months)
            .join(rows, "manifest_name", "left_anti")
            .withColumn("is_new", F.lit(False))
        )
        manifests_df = existing_df.union(
            rows.withColumn("is_new", F.lit(True)).select(existing_df.columns)
        )
        latest_dt, days = _affected_days(manifests_df)
        if days:
            inputs = self.read_inputs()
            files_df = scratch.keep(
                manifests.select_input_files(
                    inputs.data_files(
                        manifests_df.filter(F.col("transaction_dt").isin(days))
                    )
                )
            )
            self.store.publish(
                inputs.fact_of(files_df, scratch),
                days,
                LoadRun(runner.batch_name(batch_id), latest_dt),
            )
        self.seen.replace(manifests_df, months)


def _affected_days(manifests_df: DataFrame) -> tuple[date, list[date]]:
    """Return the latest date seen and the earlier days to rebuild.

    A day is rebuilt if one of its feed-hours has a new latest manifest, or if it was the latest day before this batch.
    """
    is_new = F.col("is_new")
    day_flags = (
        manifests.flag_duplicates(manifests_df)
        .groupBy("transaction_dt")
        .agg(
            F.bool_or(is_new & (F.col("duplicate_manifest_ind") == "N")).alias(
                "has_new_winner"
            ),
            F.bool_or(~is_new).alias("was_seen"),
        )
        .collect()
    )
    latest_dt = max((row.transaction_dt for row in day_flags), default=date.min)
    previous_latest_dt = max(
        (row.transaction_dt for row in day_flags if row.was_seen), default=None
    )
    affected = (
        row.transaction_dt
        for row in day_flags
        if row.has_new_winner or row.transaction_dt == previous_latest_dt
    )
    return latest_dt, [day for day in affected if day < latest_dt]
