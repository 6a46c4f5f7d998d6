"""Streaming event load that automatically ingests files from a landing folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.frames import values_frame
from feedworks.operators import audit, facts, manifests
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans import event_findings
from feedworks.plans.event_load import (
    MANIFEST_DAY_PARTITIONING,
    EventInputs,
    FactStore,
    batch_days,
    rebuild_days,
    register_manifests,
)
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.tables import DatePartitionedTable, Table
from feedworks.sources.feeds import AvroFeeds
from feedworks.sources.files import (
    MANIFEST_FOLDER,
    list_files,
    read_landing_folder,
    stream_landing_folder,
)
from feedworks.sources.tables import read_staged, read_table
from feedworks.streaming import runner

_DAY = "transaction_dt"
_MANIFEST_SCHEMA = """
    manifest_name string, feed string, transaction_dt date, transaction_hour int, stamp bigint,
    arrived_ts timestamp_ntz, content string, batch_id bigint"""
_STATUS_SCHEMA = "transaction_dt date, feed_hours int, superseded bigint, status string"


class LandingLoad(runner.StreamJob):
    """Keeps the event load tables in ``warehouse`` in sync with the files in ``landing``.

    Files may arrive in any order and are left in place, but each must be written atomically. A batch affects the
    days of its manifests, days that were missing one of its data files, and the previously open day once a later
    day makes it due. An affected day that is due is rebuilt only if its files differ from those of its last
    completed load, so batch retries are idempotent. A day that no longer produces rows is cleared. ``load_dt`` is
    the latest date seen. Every load rereads the lookups, plus the placements and control totals under ``tables_dir``.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, landing: str, tables_dir: str
    ) -> None:
        super().__init__(spark, f"{warehouse}/streams/landing")
        self.landing = landing
        self.tables = tables_dir
        self.store = FactStore(spark, warehouse)
        self.day_status = DatePartitionedTable(
            spark, f"{self.root}/day_status", _STATUS_SCHEMA, _DAY
        )
        self.missing_files = DatePartitionedTable(
            spark, f"{self.root}/missing_files", f"{_DAY} date, file_path string", _DAY
        )
        self._manifests = Table(
            spark, f"{self.root}/manifests", _MANIFEST_SCHEMA, MANIFEST_DAY_PARTITIONING
        )
        self._built_from = DatePartitionedTable(
            spark,
            f"{self.root}/built_from",
            f"{_DAY} date, files bigint, load_id bigint",
            _DAY,
        )
        self._feeds = AvroFeeds(spark, landing)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process the files delivered since the last batch, repeating at the ``every`` interval if set."""
        return runner.start(
            stream_landing_folder(self.spark, self.landing),
            self.apply_batch,
            self.root,
            every=every,
        )

    def summary(self) -> DataFrame:
        """Return each day's status, missing file count, fact totals and difference from the control total."""
        missing_df = (
            self.missing_files.read()
            .groupBy(_DAY)
            .agg(F.count("*").alias("files_missing"))
        )
        totals_df = (
            self.store.read_fact()
            .groupBy(_DAY)
            .agg(F.count("*").alias("fact_rows"), *facts.sum_measure_exprs())
        )
        days_df = (
            self.day_status.read()
            .join(missing_df, _DAY, "left")
            .join(totals_df, _DAY, "left")
            .fillna(0)
        )
        difference_expr = "if(fact_rows > 0, outside_impression_count - impressions, NULL) AS impression_difference"
        audited_df = days_df.join(
            audit.get_latest_audit(self.store.audit.read()), _DAY, "left"
        )
        return audited_df.selectExpr(*days_df.columns, difference_expr)

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        new_manifests_df = scratch.keep(self._new_manifests(rows, batch_id, scratch))
        late_files_df = self.missing_files.read().join(
            rows, F.col("file_path") == F.col("path"), "left_semi"
        )
        affected_days, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(
                new_manifests_df.select(_DAY)
                .union(late_files_df.select(_DAY))
                .dropna(),
                _DAY,
            ),
            lambda: self._manifests.upserted(
                new_manifests_df, ["manifest_name"]
            ).write(),
        )
        previous_open_days = self.day_status.days()[-1:]
        latest_dt = max([*affected_days, *previous_open_days], default=date.min)
        days = sorted(
            affected_days | {day for day in previous_open_days if day < latest_dt}
        )
        due_days = [day for day in days if day < latest_dt]

        manifests_df = self._manifests.read(zip(days)).unionByName(
            new_manifests_df.filter(F.isnull(_DAY))
        )
        present_df = self._feeds.files_beside(
            manifests.explode_file_paths(manifests.get_latest_manifests(manifests_df)),
            scratch,
        )
        listed_df = scratch.keep(manifests.data_files(manifests_df, present_df))
        self._load(
            scratch.keep(manifests.select_input_files(listed_df)),
            due_days,
            latest_dt,
            scratch,
        )

        findings_df = event_findings.check_manifests(
            manifests_df, listed_df, days
        ).filter(f"(check_name, subject) != ('short_day', '{latest_dt}')")
        status_df = manifests.summarize_delivered_hours(manifests_df).withColumn(
            "status", manifests.day_status(F.col(_DAY) == latest_dt)
        )
        run_concurrently(
            self.spark,
            lambda: register_manifests(
                self.store,
                manifests_df,
                list(zip([*days, "none"])),
                due_days,
                self.store.loads.last(),
            ),
            lambda: self.store.findings.record(
                findings_df, latest_dt, runner.batch_name(batch_id)
            ),
        )
        # Write these two tables last: they determine which days a batch affects, including on retry.
        self.day_status.replace_days(status_df)
        self.missing_files.replace_days(
            listed_df.filter("NOT present")
            .select(_DAY, "file_path")
            .dropna()
            .distinct(),
            days,
        )

    def _new_manifests(
        self, batch_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> DataFrame:
        """Return the batch's manifests. Empty files trigger a batch but yield no rows, so are listed separately."""
        empty_files_df = list_files(
            self.spark, self.landing, [MANIFEST_FOLDER], scratch=scratch
        ).filter("size = 0")
        empty_manifests_df = manifests.parse_manifests(
            empty_files_df.withColumn("content", F.lit(""))
        )
        existing_df = self._manifests.read(
            self._manifests.partitions_of(empty_manifests_df)
        ).filter(F.col("batch_id") < batch_id)
        new_df = manifests.parse_manifests(batch_df).unionByName(
            empty_manifests_df.join(existing_df, "manifest_name", "left_anti")
        )
        return new_df.withColumn("batch_id", F.lit(batch_id))

    def _load(
        self,
        files_df: DataFrame,
        due_days: Collection[date],
        run_date: date,
        scratch: Scratch,
    ) -> None:
        """Rebuild the ``due_days`` whose current file set, identified by a hash of its paths, has not been loaded."""
        digests_df = files_df.groupBy(F.col("delivery_dt").alias(_DAY)).agg(
            F.expr("bit_xor(xxhash64(feed, file_path)) AS files")
        )
        expected_df = (
            values_frame(self.spark, due_days, _DAY, "date")
            .join(digests_df, _DAY, "left")
            .fillna(0)
        )
        loaded_df = self._built_from.read_days(due_days).filter(
            F.col("load_id") <= self.store.loads.last()
        )
        for days in batch_days(
            collect_distinct_dates(
                expected_df.join(loaded_df, [_DAY, "files"], "left_anti"), _DAY
            )
        ):
            load = self.store.next_load(run_date)
            inputs = EventInputs(
                read_landing_folder(self.spark, self.landing, ["lookups"], scratch),
                self._feeds,
                read_table(self.spark, self.tables, "placements"),
                read_staged(self.spark, self.tables, "report"),
            )
            self._built_from.replace_days(
                expected_df.filter(F.col(_DAY).isin(days)).withColumn(
                    "load_id", F.lit(load.number)
                )
            )
            load_files_df = files_df.filter(F.col("delivery_dt").isin(days))
            rebuild_days(
                inputs, load_files_df, self.store, load, days, empty_unusable=True
            )
            self.store.loads.finish(load.number, run_dt=run_date)
