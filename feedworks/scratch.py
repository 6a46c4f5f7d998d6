"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedworks import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory under the checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the
    application ends, so lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._path = f"{get_checkpoint_dir(spark)}/feedworks-{uuid.uuid4().hex}"
        self._system, self._location = filesystem.resolve_path(spark, self._path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def folder(self, name: str) -> str:
        """Return an unused path inside the scratch directory."""
        return f"{self._path}/{name}-{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = self.folder("rows")
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def new_warehouse(spark: SparkSession) -> str:
    """Return the path of an empty temporary warehouse that lasts until the application ends."""
    return Scratch(spark).folder("warehouse")
