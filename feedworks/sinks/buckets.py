"""Parquet datasets bucketed and sorted by key, so joins and windows on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so each read or write temporarily registers the directory
as an external table. The files remain plain Parquet, and no persistent metastore is required.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedworks.scratch import Scratch

ROWS_PER_BUCKET = 2_000_000
# Smaller buckets increase parallelism, but below this size the small-file overhead outweighs the gain.
_MIN_ROWS = 100_000
# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 1 << 16


def task_count_for_rows(rows: int) -> int:
    """Return the number of tasks needed to process at most ``ROWS_PER_BUCKET`` rows per task."""
    return max(math.ceil(rows / ROWS_PER_BUCKET), 1)


class BucketLayout(NamedTuple):
    """A spec for ``number`` buckets hashed on ``key``. Data must be read with the layout it was written with."""

    key: Sequence[str]
    number: int

    @classmethod
    def sized(cls, spark: SparkSession, key: Sequence[str], rows: int) -> BucketLayout:
        """Size a layout for a row count. Bucket counts are powers of two, so growth splits buckets without mixing them."""
        target_buckets = max(
            task_count_for_rows(rows),
            min(rows // _MIN_ROWS, spark.sparkContext.defaultParallelism),
            2,
        )
        return cls(key, min(1 << (target_buckets - 1).bit_length(), _MAX_BUCKETS))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by the bucket key so they are co-partitioned with the stored data."""
        return rows.repartition(self.number, *self.key)

    def write(
        self,
        rows: DataFrame,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        append: bool = False,
    ) -> None:
        """Overwrite or append to the dataset at ``path``. Each task writes one file per bucket it has rows for."""
        writer = rows.write.format("parquet").options(
            path=path, partitionOverwriteMode="static"
        )
        writer = (
            writer.partitionBy(*partition_by)
            .bucketBy(self.number, *self.key)
            .sortBy(*self.key)
        )
        with self._table(
            rows.sparkSession, path, rows.schema.toNullable().toDDL(), partition_by
        ) as table_name:
            writer.mode("append" if append else "overwrite").saveAsTable(table_name)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a dataset, or one of its partitions, as a bucketed table."""
        with self._table(spark, path, schema) as table_name:
            return spark.table(table_name)

    def keep(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Materialize ``rows`` like ``Scratch.keep``, but as a bucketed table."""
        path = scratch.folder("buckets")
        self.write(rows, path)
        return self.read(scratch.spark, path, rows.schema.toNullable().toDDL())

    @contextmanager
    def _table(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> Iterator[str]:
        table_name = f"feedworks_{uuid.uuid4().hex}"
        key_sql = ", ".join(self.key)
        partition_sql = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        layout_sql = f"{partition_sql} CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.number} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {layout_sql} LOCATION {{path}}",
            path=path,
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
