"""Utilities for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks.operators.ordering import collect_distinct_dates
from feedworks.scratch import Scratch
from feedworks.session import ROCKSDB_STATE_SETTINGS


def batch_name(batch_id: int) -> str:
    """Return the run name that identifies a micro-batch's output."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``root``.

    The Spark checkpoint is the only record of completed batches. Spark retries the unfinished batch
    on restart, so applying a batch must be idempotent, even after a partial write.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        with Scratch(self.spark) as scratch:
            self._apply(self._store(rows, batch_id, scratch), batch_id, scratch)

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """Materialize the batch so that later reads do not recompute it."""
        return scratch.keep(rows)

    @abstractmethod
    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply a materialized batch to the output tables."""


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    root: str,
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handle_batch``, checkpointing under ``root``.

    The query processes the available data and stops, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. On restart, Spark retries the unfinished batch with the same ID, so the handler
    must key its writes by batch ID. No job sets a watermark, so Spark never drops late data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{root}/progress"
    )
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this context, unless the session configures a state store."""
    unset_keys = [
        key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def replay(rows: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches, staging it as Parquet in a new ``folder``.

    Use this to backfill a streaming job with data that arrived before the job existed.
    """
    rows.write.option(
        "maxRecordsPerFile", max(math.ceil(rows.count() / num_batches), 1)
    ).parquet(folder)
    spark = rows.sparkSession
    num_files = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    reader = spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", max(math.ceil(num_files / num_batches), 1)
    )
    return reader.parquet(folder)


def replay_by_day(
    rows: DataFrame,
    day: str,
    folder: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Like ``replay``, but in date order and without splitting a date across batches. Restarts the job per batch."""
    days = sorted(collect_distinct_dates(rows.dropna(subset=day), day))
    days_per_batch = max(math.ceil(len(days) / num_batches), 1)
    for offset in range(0, len(days), days_per_batch):
        rows.filter(rows[day].isin(days[offset : offset + days_per_batch])).write.mode(
            "append"
        ).parquet(folder)
        start_job(
            rows.sparkSession.readStream.schema(rows.schema).parquet(folder)
        ).awaitTermination()
