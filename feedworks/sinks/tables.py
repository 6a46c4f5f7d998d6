"""Warehouse tables, stored as plain Parquet that ``spark.read.parquet(path)`` can read directly.

All writes use overwrite mode. Dynamic partition overwrite keeps the old files until the new ones are complete,
so a partition's new rows can be derived from its existing ones. There are no transactions: a job makes each
write idempotent and records its run in a ``RunLedger`` last. Each table expects one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks import filesystem
from feedworks.findings import FINDING_SCHEMA
from feedworks.frames import column_names, empty_frame
from feedworks.operators.joins import upsert
from feedworks.session import run_concurrently

# Values for a table's partition columns, or a prefix of them: dates, numbers or simple strings.
Partition = Sequence[object]

# Parquet skips data by page, so a point lookup on the lookup column reads at least this many rows.
_LOOKUP_PAGE_ROWS = 1000


class TableChange(NamedTuple):
    """A pending overwrite of a whole table, or of the listed ``partitions`` plus those present in ``rows``.

    If ``tasks`` is set, rows are coalesced to at most that many write tasks. Otherwise they are shuffled by partition.
    """

    table: Table
    rows: DataFrame
    partitions: Collection[Partition] | None = None
    tasks: int | None = None

    def write(self) -> None:
        """Apply the change to the table."""
        self.table.replace(self.rows, self.partitions, self.tasks)


def write_together(*changes: TableChange) -> None:
    """Apply changes concurrently. No change may read a partition that another overwrites."""
    if changes:
        run_concurrently(changes[0].table.spark, *(change.write for change in changes))


class Table:
    """A table overwritten in full or by partition. If ``schema`` is omitted, it is inferred from the files.

    ``partition_by`` maps each partition column to a SQL expression that derives it when missing from the input.
    Partition columns outside the schema only control the storage layout and are hidden from reads by default,
    as are the ``bookkeeping`` columns, which let a rerun identify its own rows. Files are sorted by
    ``lookup_column`` and have Bloom filters on it, so filtering on that column skips most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Mapping[str, str] | None = None,
        *,
        bookkeeping: Sequence[str] = (),
        lookup_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = dict(partition_by or {})
        self.name = path.rpartition("/")[2]
        self._bookkeeping = bookkeeping
        self._lookup_column = lookup_column

    def is_written(self) -> bool:
        """Return whether a full overwrite has completed, based on the ``_SUCCESS`` marker."""
        return filesystem.exists(self.spark, f"{self.path}/_SUCCESS")

    def folder(self, partition: Partition) -> str:
        """Return the path of a partition."""
        return self.path + "".join(
            f"/{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=False)
        )

    def partitions(self) -> list[tuple[str, ...]]:
        """List existing partitions from the directory structure, without reading any data."""
        discovered: list[tuple[str, ...]] = [()]
        for prefix in (f"{name}=" for name in self.partition_by):
            children = (
                (parent, name)
                for parent in discovered
                for name in filesystem.list_names(self.spark, self.folder(parent))
            )
            discovered = [
                (*parent, name.removeprefix(prefix))
                for parent, name in children
                if name.startswith(prefix)
            ]
        return discovered

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """Collect the distinct partition values of ``rows``."""
        return sorted(
            map(
                tuple,
                self._placed(rows).select(*self.partition_by).distinct().collect(),
            )
        )

    def read(
        self, partitions: Iterable[Partition] = ((),), *, placed: bool = False
    ) -> DataFrame:
        """Read the given partitions (all by default). ``placed`` includes all partition and bookkeeping columns."""
        paths = [
            path
            for path in map(self.folder, partitions)
            if filesystem.exists(self.spark, path)
        ]
        if self.schema is None:
            df = self.spark.read.options(basePath=self.path, mergeSchema=True).parquet(
                *paths
            )
        elif paths:
            reader = self.spark.read.option("basePath", self.path).schema(
                self._stored_schema
            )
            df = reader.parquet(*paths).selectExpr(*self._stored_schema.names)
        else:
            df = self._placed(empty_frame(self.spark, self.schema))
        hidden_columns = {
            *self._bookkeeping,
            *self.partition_by.keys() - column_names(self.schema or ""),
        }
        return df if placed else df.drop(*hidden_columns)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        tasks: int | None = None,
    ) -> None:
        """Overwrite as in ``TableChange``. ``rows`` may read from this table only if ``partitions`` is set, even if empty."""
        old_files = {
            path: filesystem.list_names(self.spark, path)
            for path in map(self.folder, partitions or ())
        }
        rows = self._conformed(rows)
        if tasks:
            rows = rows.coalesce(tasks)
        elif self.partition_by:
            # Avoid one file per task per partition. Rebalancing merges small partitions and splits large ones.
            rows = rows.hint("rebalance", *self.partition_by)
        options = {
            "partitionOverwriteMode": "static" if partitions is None else "dynamic"
        }
        if self._lookup_column:
            rows = rows.sortWithinPartitions(*self.partition_by, self._lookup_column)
            options[f"parquet.bloom.filter.enabled#{self._lookup_column}"] = True
            options |= {
                "parquet.bloom.filter.adaptive.enabled": True,
                "parquet.page.row.count.limit": _LOOKUP_PAGE_ROWS,
            }
        rows.write.options(**options).partitionBy(*self.partition_by).mode(
            "overwrite"
        ).parquet(self.path)
        for path, files in old_files.items():
            if files and filesystem.list_names(self.spark, path) == files:
                rows.limit(0).drop(*self.partition_by).write.mode("overwrite").parquet(
                    path
                )

    def upserted(self, rows: DataFrame, key: Sequence[str]) -> TableChange:
        """Return a change that upserts ``rows`` by ``key``. The key must determine the partition."""
        partitions = self.partitions_of(rows)
        return TableChange(
            self,
            upsert(self.read(partitions, placed=True), self._placed(rows), key),
            partitions,
        )

    def delete(self, condition: Column) -> None:
        """Permanently delete rows matching ``condition``, rewriting only the affected partitions."""
        if partitions := self.partitions_of(self.read(placed=True).filter(condition)):
            self.replace(
                self.read(partitions, placed=True).filter(~condition.eqNullSafe(True)),
                partitions,
            )

    @cached_property
    def _stored_schema(self) -> StructType:
        return self._placed(empty_frame(self.spark, self.schema)).schema.toNullable()

    def _placed(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.expr(sql)
            for name, sql in self.partition_by.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the declared column order and types. A missing column raises an error."""
        rows = self._placed(rows)
        return (
            rows
            if self.schema is None
            else rows.selectExpr(*self._stored_schema.names).to(self._stored_schema)
        )


class DatePartitionedTable(Table):
    """A table that is partitioned by one of its date columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, schema, {date_column: date_column})

    def days(self) -> list[date]:
        """List the existing partition dates."""
        return [date.fromisoformat(day) for (day,) in self.partitions()]

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates."""
        return self.read(zip(days))

    def replace_days(self, rows: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the date partitions present in ``rows`` and truncate any others listed in ``days``."""
        self.replace(rows, list(zip(days)))


class AppendOnlyTable(Table):
    """An append-only table partitioned by run, so a rerun overwrites only its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, path, schema, {"run": "'priming'"})

    def read_run(self, run_name: str) -> DataFrame:
        """Read the rows written by the given run."""
        return self.read([(run_name,)])

    def read_other_runs(self, run_name: str) -> DataFrame:
        """Read all rows except those from the given run, which may be incomplete."""
        return self.read(placed=True).filter(F.col("run") != run_name).drop("run")

    def has_run(self, run_name: str) -> bool:
        """Return whether a partition exists for the given run."""
        return filesystem.exists(self.spark, self.folder((run_name,)))

    def append(self, rows: DataFrame, run_name: str) -> None:
        """Write ``rows`` to the run's partition, leaving other runs untouched."""
        if not re.fullmatch(r"[\w.-]+", run_name):
            raise ValueError(
                f"A run name may hold only letters, digits, '_', '.' and '-': {run_name!r}"
            )
        self._conformed(rows).drop("run").write.mode("overwrite").parquet(
            self.folder((run_name,))
        )

    def appended(self, rows: DataFrame, run_name: str) -> TableChange:
        """Return a change that appends ``rows`` under the given run."""
        return TableChange(self, rows.withColumn("run", F.lit(run_name)), [(run_name,)])


class RunLedger(AppendOnlyTable):
    """A log of a job's completed runs, numbered from 1. Retries reuse the same number until the run is recorded."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = "run_dt date"
    ) -> None:
        super().__init__(spark, path, schema)

    def last(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        last_started = max((int(number) for (number,) in self.partitions()), default=0)
        return (
            last_started
            if Table(self.spark, self.folder((last_started,))).is_written()
            else max(last_started - 1, 0)
        )

    def entry(self, number: int) -> Row:
        """Return a run's ledger entry, or an all-null row if the run has not completed."""
        return self.read_run(str(number)).first() or Row(
            **dict.fromkeys(column_names(self.schema))
        )

    def finish(self, number: int, **values: object) -> None:
        """Mark a run as complete by writing its ledger row. Omitted columns are null."""
        columns = (
            F.lit(values.get(name)).alias(name) for name in column_names(self.schema)
        )
        self.append(
            self.spark.range(0, 1, numPartitions=1).select(*columns), str(number)
        )


class FindingsLog(AppendOnlyTable):
    """A job's findings, partitioned by run and stored at ``findings/<job>`` in the warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str, job: str) -> None:
        super().__init__(
            spark,
            f"{warehouse}/findings/{job}",
            f"job string, run_dt date, {FINDING_SCHEMA}",
        )

    def record(
        self, findings_df: DataFrame, run_date: date, run_name: str | None = None
    ) -> None:
        """Write a run's findings. ``run_date`` is the default for both the ``run_dt`` column and the run name."""
        run_dt = F.col("run_dt") if "run_dt" in findings_df.columns else F.lit(run_date)
        log_df = findings_df.withColumns({"job": F.lit(self.name), "run_dt": run_dt})
        self.append(log_df.hint("rebalance"), run_name or run_date.isoformat())


class VersionedTable:
    """A table with snapshot isolation for readers. Each write creates a new version directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def current(self) -> Table | None:
        """Return the latest fully written version, if any."""
        version_names = reversed(filesystem.list_names(self.spark, self.path))
        return next(filter(Table.is_written, map(self._version, version_names)), None)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version. They may be derived from the current version."""
        last_version = max(
            map(int, filter(str.isdigit, filesystem.list_names(self.spark, self.path))),
            default=0,
        )
        self._version(f"{last_version + 1:06d}").replace(rows)

    def _version(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", self.schema)
