"""A stream that follows the agency master, and changes only the opt-in rows of agencies that changed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.findings import WARNING, as_findings
from feedworks.frames import values_frame
from feedworks.operators import optin
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans.applied_details import AGENCY_BUCKETS, AppliedDetailsTable
from feedworks.plans.optin import HISTORY_SCHEMA, OptinSettings, purge_refresh_history
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.tables import (
    DatePartitionedTable,
    FindingsLog,
    AppendOnlyTable,
    Table,
)
from feedworks.streaming import runner


class AgencyRefresh(runner.StreamJob):
    """Maintains the applied ``details``, ``vendor_list`` and change ``history`` for a static ``rule_log``.

    Each daily snapshot must arrive complete and in date order. Late rows are reported and ignored.
    Each batch diffs consecutive snapshots, starting from the last one applied, and expands the rules only over the
    delta. A detail row's ``inserted_dt`` is the date on which it most recently started matching.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule_log: DataFrame,
        settings: OptinSettings = OptinSettings(),
        buckets: int = AGENCY_BUCKETS,
    ) -> None:
        super().__init__(spark, root)
        self.rule_log, self.settings = rule_log, settings
        self.details = AppliedDetailsTable(
            spark,
            f"{root}/details",
            f"{optin.DETAIL_SCHEMA}, inserted_dt date",
            buckets,
        )
        self.vendor_list = Table(
            spark,
            f"{root}/list",
            optin.LIST_SCHEMA,
            {"bucket": self.details.partition_by["bucket"]},
        )
        self.history = DatePartitionedTable(
            spark, f"{root}/refresh_history", HISTORY_SCHEMA, "refresh_dt"
        )
        self.findings = FindingsLog(spark, root, "agency_refresh")
        self._applied = AppendOnlyTable(
            spark,
            f"{root}/applied_masters",
            f"snapshot_dt date, {optin.LOCATION_SCHEMA}",
        )

    def start(
        self, agency_master: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of daily agency master snapshots."""
        return runner.start(agency_master, self.apply_batch, self.root, every=every)

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        return scratch.keep(
            optin.places(rows.filter("snapshot_dt IS NOT NULL"), keep=["snapshot_dt"])
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        run = runner.batch_name(batch_id)
        previous_df = self._applied.read_run(runner.batch_name(batch_id - 1))
        applied_dt = max(
            collect_distinct_dates(previous_df, "snapshot_dt"), default=None
        )
        batch_dates = collect_distinct_dates(rows, "snapshot_dt")
        new_dates = sorted(
            day for day in batch_dates if applied_dt is None or day > applied_dt
        )
        if len(new_dates) < len(batch_dates):
            self._report_stale(
                rows.filter(F.col("snapshot_dt") <= applied_dt), applied_dt, run
            )
        if new_dates:
            # The initial snapshot is diffed against an empty baseline and excluded from the change history.
            baseline_df = values_frame(
                self.spark,
                [applied_dt or new_dates[0] - timedelta(1)],
                "snapshot_dt",
                "date",
            )
            new_snapshots_df = rows.filter(F.col("snapshot_dt") >= new_dates[0])
            snapshots_df = previous_df.union(new_snapshots_df).unionByName(
                baseline_df, allowMissingColumns=True
            )
            delta_df = scratch.keep(
                optin.compute_membership_delta(self.rule_log, snapshots_df)
            )
            history_df = (
                delta_df
                if applied_dt
                else delta_df.filter(F.col("snapshot_dt") > new_dates[0])
            )
            if buckets := self.vendor_list.partitions_of(delta_df):
                run_concurrently(
                    self.spark,
                    lambda: self._change_details(
                        scratch.keep(optin.get_latest_changes(delta_df)),
                        delta_df,
                        batch_id,
                    ),
                    lambda: self._change_list(
                        delta_df, optin.get_master_as_of(rows, new_dates[-1]), buckets
                    ),
                    lambda: self.history.replace_days(
                        history_df.withColumnRenamed("snapshot_dt", "refresh_dt")
                    ),
                )
            purge_refresh_history(self.history, new_dates[-1], self.settings)
        self._applied.append(
            optin.get_master_as_of(rows, new_dates[-1]) if new_dates else previous_df,
            run,
        )

    def _change_details(
        self, latest_changes_df: DataFrame, delta_df: DataFrame, batch_id: int
    ) -> None:
        inserts_df = latest_changes_df.filter("change = 'add'").withColumnRenamed(
            "snapshot_dt", "inserted_dt"
        )
        self.details.changed(
            delta_df.filter("change = 'delete'"), inserts_df, batch_id
        ).write()

    def _change_list(
        self, delta_df: DataFrame, master_df: DataFrame, buckets: list[tuple]
    ) -> None:
        agencies_df = delta_df.select(*optin.AGENCY_KEY).distinct()
        self.vendor_list.replace(
            optin.recompute_vendor_list(
                self.vendor_list.read(buckets), self.rule_log, master_df, agencies_df
            ),
            buckets,
        )

    def _report_stale(self, stale_df: DataFrame, applied_dt: date, run: str) -> None:
        findings_df = as_findings(
            stale_df.groupBy("snapshot_dt").count(),
            "stale_master_rows",
            WARNING,
            subject=F.col("snapshot_dt"),
            detail=f"came after the list of {applied_dt} was applied, and are ignored",
            occurrences=F.col("count"),
        )
        self.findings.record(findings_df, applied_dt, run)
