"""File system readers for the landing store, bundle inboxes and Avro files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks import filesystem
from feedworks.frames import union_all, values_frame
from feedworks.functions.times import from_epoch_seconds
from feedworks.scratch import Scratch
from feedworks.session import get_shuffle_partitions
from feedworks.sources.stores import entries, read_range

# Spark bundles the Avro format, but its short name is only registered by an extra module.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# RFC 4180 CSV: quotes are escaped by doubling and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

MANIFEST_FOLDER = "manifests/"
DATA_FOLDER = "feeds/"

# Landing store folders that contain text files.
_TEXT_FOLDERS = (MANIFEST_FOLDER, "lookups", "history")
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_ENTRY_SCHEMA = "path string, is_file boolean, size bigint, modified_ns bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | DataFrame = ("",),
    *,
    recursive: bool = True,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return a snapshot of the files in the given ``folders`` under ``root``, including empty files.

    Each row has the ``path`` relative to the root, ``arrived_ts``, ``size`` and a ``location`` that executors can
    open. Executors list the folders one level at a time, so file names never pass through the driver. The listing
    is materialized so that all steps of a job see the same files.
    """
    prefix = _folder_uri(spark, root)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entry_rows = (
                (
                    f"{folder}/{name}".strip("/"),
                    entry.is_file,
                    entry.size,
                    entry.mtime_ns,
                )
                for name, entry in entries(f"{prefix}{folder}".rstrip("/"))
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(entry_rows), pa.struct(schema))
            )

    if not isinstance(folders, DataFrame):
        folders = values_frame(
            spark, (folder.strip("/") for folder in folders), "path", "string"
        )
    scratch, level_dfs = scratch or Scratch(spark), []
    while not level_dfs or recursive and not folders.isEmpty():
        repartitioned_df = folders.toDF("path").repartition(
            get_shuffle_partitions(spark), "path"
        )
        level_dfs.append(
            scratch.keep(repartitioned_df.mapInArrow(list_level, _ENTRY_SCHEMA))
        )
        folders = level_dfs[-1].where("NOT is_file").select("path")
    return (
        union_all(level_dfs)
        .where("is_file")
        .select(
            "path",
            from_epoch_seconds(F.expr("modified_ns div 1000000000")).alias(
                "arrived_ts"
            ),
            "size",
            F.rtrim(F.concat(F.lit(prefix), "path"), F.lit("/")).alias("location"),
        )
    )


def read_landing_folder(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = _TEXT_FOLDERS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read a landing folder's text files as a ``landing_files`` table. ``feeds.AvroFeeds`` discovers the data files.

    Content is read lazily: only if the column is used, and only for files that pass any filter on the path.
    """

    @F.arrow_udf("binary")
    def read_content(locations: pa.Array) -> pa.Array:
        return pa.array(map(read_range, locations.to_pylist()), pa.binary())

    text_files_df = list_files(spark, root, folders, scratch=scratch)
    return text_files_df.select(
        "path", "arrived_ts", _as_text(read_content("location")).alias("content")
    )


def stream_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files that arrive in a landing folder as ``landing_files`` rows. Only manifests are opened.

    Spark tracks the paths it has processed, so files stay in place, and none are skipped because of their age.
    Empty files produce no rows.
    """
    _limit_listing_parallelism(spark)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(root)
    arrived_ts = from_epoch_seconds(F.unix_seconds("modificationTime")).alias(
        "arrived_ts"
    )
    landing_df = files_df.select(
        source_file(spark, root).alias("path"),
        arrived_ts,
        _as_text(F.col("content")).alias("content"),
    )
    is_manifest = F.col("path").startswith(MANIFEST_FOLDER)
    return landing_df.where(is_manifest).union(
        landing_df.where(~is_manifest).withColumn("content", F.lit(""))
    )


def read_bundle_folder(spark: SparkSession, root: str) -> DataFrame:
    """List an inbox's top-level archives and marker files as ``bundle_files``, with ``location`` instead of content."""
    return list_files(spark, root, recursive=False).withColumnRenamed(
        "path", "file_name"
    )


def read_avro(
    spark: SparkSession, paths: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read Avro files with the given schema, defaulting to their writer schema and logical types.

    With an explicit schema, unknown fields are ignored and missing fields are null. Paths are literal, not globs.
    """
    _limit_listing_parallelism(spark)
    reader = spark.read.format(AVRO_FORMAT)
    return (reader.schema(schema) if schema else reader).load(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )


def source_file(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``. The files must be under ``root``."""
    # The path is URI-encoded, so a plus sign is not a space. Decode only when needed and slice by bytes:
    # decoding the path and counting its characters each take longer than reading the row.
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(
        path.cast("binary"), F.lit(len(_folder_uri(spark, root).encode()) + 1)
    ).cast("string")


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap listing parallelism unless already configured. Spark would start a task per file just to get its size."""
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, get_shuffle_partitions(spark))


def _as_text(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, folder).removesuffix("/") + "/"
