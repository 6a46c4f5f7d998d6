"""Streaming job that updates the SCD Type 2 dimensions as snapshot files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.operators import history, snapshots
from feedworks.plans.history_tables import SNAPSHOT_YEAR_PARTITIONING, HistoryTables
from feedworks.scratch import Scratch
from feedworks.sinks.tables import TableChange, AppendOnlyTable, Table, write_together
from feedworks.sources.archives import MEMBER_SCHEMA
from feedworks.streaming import runner

_BUNDLE_SCHEMA = """
    bundle string, source_cd string, stamp bigint, snapshot_dt date, missing_members int, sidecar_faults int,
    verdict string, kept_in array<string>, written_by string, was_applied boolean"""


class ContinuousHistory(runner.StreamJob):
    """Maintains the history of all eight dimensions, regardless of file arrival order.

    A bundle is included only while its status, based on the files received so far, is accepted. Each batch
    revalidates only the bundles it adds files to, and replays a source from the earliest snapshot whose status
    changed. It reads only the versions that are still open or were closed since that snapshot.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = HistoryTables(spark, f"{root}/history")
        self.members = AppendOnlyTable(
            spark, f"{root}/members", f"stamp bigint, {MEMBER_SCHEMA}"
        )
        self.bundles = Table(
            spark, f"{root}/bundles", _BUNDLE_SCHEMA, SNAPSHOT_YEAR_PARTITIONING
        )
        super().__init__(spark, root)

    def start(self, members_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of extracted snapshot archive members."""
        return runner.start(
            snapshots.parse_bundle_names(members_df),
            self.apply_batch,
            self.root,
            every=every,
        )

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        self.members.append(rows, runner.batch_name(batch_id))
        return self.members.read_run(runner.batch_name(batch_id))

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        run = runner.batch_name(batch_id)
        bundles_df = scratch.keep(history.mark_replay(self._verdicts(rows, run)))
        changes = [
            TableChange(
                self.bundles, bundles_df.withColumn("written_by", F.lit(run)), []
            )
        ]
        if replay_plan := history.plan_replay(bundles_df):
            snapshot_rows_df = scratch.keep(
                replay_plan.rows(self.members.read_run, scratch)
            )
            changes += self.table.replayed(
                replay_plan, snapshot_rows_df, run, scratch, align=False
            ).changes
        write_together(*changes)

    def _verdicts(self, arrived: DataFrame, run: str) -> DataFrame:
        """Return each known bundle with its validation status and whether it ``was_applied`` before this batch."""
        existing_df = self.bundles.read()
        affected_df = arrived.select("bundle").distinct()
        previous_runs = (
            existing_df.join(affected_df, "bundle")
            .select(F.explode("kept_in"))
            .distinct()
            .collect()
        )
        members_df = self.members.read({*previous_runs, (run,)}, placed=True).join(
            affected_df, "bundle", "left_semi"
        )
        runs_df = members_df.groupBy("bundle").agg(
            F.collect_set("run").alias("kept_in")
        )
        revalidated_df = snapshots.parse_bundle_names(
            snapshots.count_bundle_errors(members_df)
        ).join(runs_df, "bundle")
        unchanged_df = existing_df.drop("verdict", "written_by", "was_applied").join(
            affected_df, "bundle", "left_anti"
        )
        applied_df = existing_df.selectExpr(
            "bundle",
            f"if(written_by = '{run}', was_applied, verdict = 'accepted') was_applied",
        )
        bundles_df = (
            unchanged_df.unionByName(revalidated_df)
            .join(applied_df, "bundle", "left")
            .fillna(False, "was_applied")
        )
        return snapshots.with_validation_status(bundles_df)
