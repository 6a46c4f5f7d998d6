"""Maintain the eight SCD Type 2 history tables by replaying snapshots.

Each table is partitioned by source hash ``bucket`` and by the run that closed the row; open rows are in
``closed_by=none``. A run rewrites the open rows of the affected buckets and adds a partition of newly
closed rows. An older partition is rewritten only if one of its rows is reopened, rolled back or purged.

A replay reads from a backup of the partitions it may overwrite. The backup is retained until the next run
replaces it, so every retry starts from the same rows, regardless of which tables an earlier attempt wrote.

The backup is bucketed and sorted by entity key. Only the new snapshots are shuffled, into matching buckets.
Open rows are compared without a shuffle and written back bucket by bucket, ready for the next run's backup.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.frames import union_all, values_frame
from feedworks.functions.times import OPEN_END, is_open
from feedworks.operators import history
from feedworks.operators.dimensions import CAMPAIGN, DIMENSIONS, ROW_KEY, Dimension
from feedworks.operators.joins import broadcast_if_small
from feedworks.operators.snapshots import stamp_to_timestamp
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.buckets import BucketLayout, task_count_for_rows
from feedworks.sinks.tables import TableChange, AppendOnlyTable, Partition, Table

SOURCE_BUCKETS = 8
# Partition bundle ledgers by snapshot year.
SNAPSHOT_YEAR_PARTITIONING = {"year": "coalesce(year(snapshot_dt), 0)"}
_NOT_CLOSED = "none"
_PARTITION_COLUMNS = ("bucket", "closed_by")


class ReplayResult(NamedTuple):
    """The table ``changes`` produced by a replay, and the versions it ``reopened``."""

    changes: list[TableChange]
    reopened: DataFrame


class _PriorState(NamedTuple):
    """The keyed ``versions`` from before a run, and the partitions the run must always overwrite.

    ``key_buckets`` is the bucket layout of the versions, and ``writers`` is the number of write tasks per table.
    """

    versions: DataFrame
    replaced: set[tuple]
    has_rows: bool
    key_buckets: BucketLayout
    writers: int


class HistoryTables:
    """One history table per dimension under ``root``. ``buckets`` must not change once the tables contain data."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = SOURCE_BUCKETS
    ) -> None:
        self.spark = spark
        self._layout = {
            "bucket": f"pmod(hash(source_cd), {buckets})",
            "closed_by": f"if(date(discontinue_ts) = '{OPEN_END.date()}', '{_NOT_CLOSED}', 'priming')",
        }
        self.tables = {
            dim: Table(spark, f"{root}/{dim.name}", _table_schema(dim), self._layout)
            for dim in DIMENSIONS
        }
        keyed_schema = ", ".join(
            f"{name} string" for name in (*ROW_KEY, "attributes", "closed_by")
        )
        prior_schema = (
            f"{keyed_schema}, bucket int, key_buckets int, {history.VERSION_SCHEMA}"
        )
        self._prior = AppendOnlyTable(spark, f"{root}/prior_versions", prior_schema)

    def read(
        self, partitions: Collection[Partition] = ((),), *, placed: bool = False
    ) -> DataFrame:
        """Union all eight tables in the keyed schema. Filtering on ``dimension`` prunes the scan to that table."""
        return union_all(
            dim.to_keyed(table.read(partitions, placed=placed))
            for dim, table in self.tables.items()
        )

    def replaced_by(self, versions: DataFrame) -> list[TableChange]:
        """Return the changes that overwrite the full history with keyed ``versions``, which should be cheap to read."""
        return [
            TableChange(table, dim.to_named(versions, history.VERSION_COLUMNS))
            for dim, table in self.tables.items()
        ]

    def replayed(
        self,
        replay: history.ReplayPlan,
        rows: DataFrame,
        run_name: str,
        scratch: Scratch,
        *,
        align: bool,
    ) -> ReplayResult:
        """Compute the table changes from replaying the stored snapshot ``rows``.

        If ``align`` is set, new creatives are adjusted to start no earlier than their campaign.
        """
        replay = replay._replace(
            restarts=broadcast_if_small(scratch.keep(replay.restarts))
        )
        restarts = replay.restarts.withColumn("bucket", F.expr(self._layout["bucket"]))
        buckets = [row.bucket for row in restarts.select("bucket").distinct().collect()]
        (
            prior_versions,
            required_partitions,
            has_rows,
            bucket_layout,
            num_write_tasks,
        ) = self._prior_versions(replay, rows, buckets, run_name)
        partitions_by_dimension = {
            dim.name: set(required_partitions) for dim in DIMENSIONS
        }
        affected_versions, rolled_back = (
            replay.affected(prior_versions, _is_open_row()),
            None,
        )
        rows = bucket_layout.deal(rows)
        if has_rows:
            replay = replay._replace(
                snapshots=broadcast_if_small(scratch.keep(replay.snapshots))
            )
            rows = rows.unionByName(
                replay.current_rows(prior_versions.filter(_is_open_row())),
                allowMissingColumns=True,
            )
            trace = bucket_layout.keep(history.trace_versions(rows), scratch)
            trace = history.continue_trace(
                trace, history.roll_back_versions(affected_versions)
            )
        else:
            trace = history.trace_versions(rows)
        trace = scratch.keep(trace, partition_by="dimension")
        new_versions = history.versions(trace)
        if align and has_rows and _has_late_campaign(affected_versions):
            new_versions = history.align_new_creatives(new_versions)
        if replay.earliest_undone is not None:
            # A replay leaves most closed versions unchanged, so those stay in their existing partitions.
            prior_closed = affected_versions.filter(~_is_open_row()).select(
                *new_versions.columns, *_PARTITION_COLUMNS
            )
            is_still_open = is_open(F.col("discontinue_ts"))
            replayed_closed = new_versions.filter(~is_still_open)
            rolled_back, newly_closed = run_concurrently(
                self.spark,
                lambda: scratch.keep(
                    _null_safe_anti_join(
                        prior_closed, replayed_closed, replayed_closed.columns
                    )
                ),
                lambda: scratch.keep(
                    _null_safe_anti_join(
                        replayed_closed, prior_closed, replayed_closed.columns
                    )
                ),
            )
            new_versions = new_versions.filter(is_still_open).union(newly_closed)
            for dimension_name, *partition in (
                rolled_back.select("dimension", *_PARTITION_COLUMNS)
                .distinct()
                .collect()
            ):
                partitions_by_dimension[dimension_name].add(tuple(partition))
        closed_by = F.when(is_open(F.col("discontinue_ts")), _NOT_CLOSED).otherwise(
            run_name
        )
        new_versions = new_versions.withColumns(
            {"bucket": F.expr(self._layout["bucket"]), "closed_by": closed_by}
        )
        restart_keys = replay.restarts.select(
            "source_cd", F.lit(_NOT_CLOSED).alias("closed_by")
        )

        def build_table_change(dimension: Dimension) -> TableChange:
            partitions, stored_columns = partitions_by_dimension[dimension.name], [
                *history.VERSION_COLUMNS,
                *_PARTITION_COLUMNS,
            ]
            prior_rows = prior_versions.filter(
                _partition_name().isin(
                    [f"{bucket}/{closed_by}" for bucket, closed_by in partitions]
                )
            )
            # A join allocates memory per input partition, so coalesce to one partition per write task first.
            retained_rows = _null_safe_anti_join(
                dimension.to_named(prior_rows, stored_columns).coalesce(
                    num_write_tasks
                ),
                restart_keys,
                restart_keys.columns,
            )
            if (
                any(closed_by != _NOT_CLOSED for _, closed_by in partitions)
                and rolled_back is not None
            ):
                removed_rows = dimension.to_named(rolled_back, stored_columns)
                retained_rows = retained_rows.filter(_is_open_row()).union(
                    _null_safe_anti_join(
                        retained_rows.filter(~_is_open_row()),
                        removed_rows,
                        retained_rows.columns,
                    )
                )
            new_rows = dimension.to_named(new_versions, stored_columns)
            partitions |= {(bucket, run_name) for bucket, _ in partitions}
            output_rows = retained_rows.unionByName(new_rows) if has_rows else new_rows
            return TableChange(
                self.tables[dimension], output_rows, partitions, num_write_tasks
            )

        return ReplayResult(
            list(map(build_table_change, DIMENSIONS)),
            history.get_reopened_versions(trace),
        )

    def restored(self, run_name: str) -> list[TableChange]:
        """Return the changes that roll back a previous attempt at a run that now has nothing to replay."""
        if not self._was_attempted(run_name):
            return []
        backup = self._prior.read_run(run_name)
        columns = [*history.VERSION_COLUMNS, *_PARTITION_COLUMNS]
        partitions = {
            (bucket, closed_by)
            for bucket, prior_closed_by in _collect_partitions(backup)
            for closed_by in (prior_closed_by, run_name)
        }
        return [
            TableChange(table, dim.to_named(backup, columns), partitions)
            for dim, table in self.tables.items()
        ]

    def forget_stopped_replay(self) -> None:
        """Clear the backup before a full history overwrite, so the next replay does not resume a failed one."""
        if self._prior.is_written():
            self._prior.replace(self._prior.read([]))

    def _was_attempted(self, run_name: str) -> bool:
        return self._prior.has_run(run_name) and self._prior.is_written()

    def _prior_versions(
        self,
        replay: history.ReplayPlan,
        new_rows: DataFrame,
        buckets: list[int],
        run_name: str,
    ) -> _PriorState:
        """Back up the partitions containing affected rows, skipping any that a previous attempt already copied."""
        is_retry = self._was_attempted(run_name)
        copied_partitions = (
            _collect_partitions(self._prior.read_run(run_name)) if is_retry else set()
        )
        affected_partitions = open_partitions = {
            (bucket, _NOT_CLOSED) for bucket in buckets
        }
        if replay.earliest_undone is not None:
            closed_versions = self.read(list(zip(buckets)), placed=True).filter(
                ~F.col("closed_by").isin(_NOT_CLOSED, run_name)
            )
            affected_partitions = open_partitions | _collect_partitions(
                replay.affected(closed_versions, F.lit(False))
            )
        # Add a null-key marker row per partition so that empty partitions are also recorded as copied.
        partition_names = values_frame(
            self.spark,
            (
                f"{bucket}/{closed_by}"
                for bucket, closed_by in affected_partitions - copied_partitions
            ),
            "name",
            "string",
        )
        markers = partition_names.selectExpr(
            "int(split(name, '/')[0]) AS bucket", "split(name, '/')[1] AS closed_by"
        )
        has_rows = is_retry or any(
            filesystem.exists(self.spark, table.path) for table in self.tables.values()
        )
        rows_to_copy = (
            self.read(affected_partitions - copied_partitions, placed=True)
            if has_rows
            else self._prior.read([])
        )
        existing_backup = self._prior.read([(run_name,)] if is_retry else [])
        row_count = union_all(
            df.select("dimension") for df in (rows_to_copy, existing_backup, new_rows)
        ).count()
        if copied_partitions:
            layout = BucketLayout(
                history.ENTITY_KEY, existing_backup.first().key_buckets
            )
        else:
            layout = BucketLayout.sized(self.spark, history.ENTITY_KEY, row_count)
        # Coalesce to limit small files: each task writes one file per bucket, and every later step opens them all.
        backup = rows_to_copy.unionByName(markers, allowMissingColumns=True).coalesce(
            layout.number
        )
        backup = backup.withColumns(
            {"key_buckets": F.lit(layout.number), "run": F.lit(run_name)}
        )
        layout.write(backup, self._prior.path, partition_by=["run"], append=is_retry)
        versions = layout.read(
            self.spark, self._prior.folder((run_name,)), self._prior.schema
        )
        return _PriorState(
            versions.filter("dimension IS NOT NULL"),
            open_partitions | copied_partitions,
            has_rows,
            layout,
            task_count_for_rows(row_count),
        )


def _has_late_campaign(affected_versions: DataFrame) -> bool:
    """Return whether a primed campaign starts after any snapshot. Only such a campaign can shift a creative's start."""
    is_primed_campaign = (F.col("dimension") == CAMPAIGN.name) & F.isnull(
        "opened_stamp"
    )
    latest_start = F.max(F.when(is_primed_campaign, F.col("effective_ts")))
    return bool(
        affected_versions.agg(
            latest_start
            > stamp_to_timestamp(F.min(F.least("opened_stamp", "first_stamp")))
        ).first()[0]
    )


def _collect_partitions(df: DataFrame) -> set[tuple]:
    return set(map(tuple, df.select(*_PARTITION_COLUMNS).distinct().collect()))


def _partition_name() -> Column:
    return F.concat_ws("/", *_PARTITION_COLUMNS)


def _table_schema(dimension: Dimension) -> str:
    return ", ".join(
        [
            *(f"{name} string" for name in ("source_cd", *dimension.fields)),
            history.VERSION_SCHEMA,
        ]
    )


def _is_open_row() -> Column:
    return F.col("closed_by") == _NOT_CLOSED


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return ``left`` rows with no match in ``right`` on ``columns``. A struct join key makes nulls compare equal."""
    join_key = F.expr(f"struct({', '.join(columns)})")
    # Use a left join and filter, because Spark would push an anti join down below a coalesce.
    joined = left.join(
        right.select(join_key.alias("other")), join_key == F.col("other"), "left"
    )
    return joined.filter(F.isnull("other")).drop("other")
