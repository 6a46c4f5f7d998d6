"""Unpack zip and tar.gz archives in parallel.

Python is used only for decompression, because Spark has no reader for these formats. It returns text, and
all splitting and validation happens in the JVM.

Each archive is a row with a ``file_name`` and either inline ``content`` or a storage ``location``, from which it is
streamed regardless of size. A tar.gz is not splittable, so one task reads it in a single pass. A zip's central
directory is loaded as a DataFrame and its members are distributed across tasks. Corruption may only be detected after
some members have been extracted, so chunks are materialized and those from corrupt archives are filtered out on read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.findings import ERROR, as_findings
from feedworks.functions.text import split_lines
from feedworks.operators.joins import broadcast_if_small
from feedworks.scratch import Scratch
from feedworks.session import get_shuffle_partitions
from feedworks.sources import containers

# Spark reads 4,096 rows at a time, so this chunk size keeps a batch near 128 MB.
CHUNK_BYTES = 32 << 10
MEMBER_SCHEMA = (
    "bundle string, member string, member_no int, line_offset bigint, content string"
)

_STATUS_SCHEMA = "fault string, replaced array<int>"
_CHUNK_SCHEMA = f"{MEMBER_SCHEMA}, {_STATUS_SCHEMA}"
_DIRECTORY_SCHEMA = f"""
    bundle string, member string, member_no int, location string, start bigint, end bigint, content binary,
    {", ".join(f"{name} bigint" for name in containers.ZIP_FIELDS)}, {_STATUS_SCHEMA}"""


def unpack_tars(
    archives_df: DataFrame,
    piece_bytes: int | None = CHUNK_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Unpack the ``.tar.gz`` files in ``archives_df`` and materialize their members in ``scratch``.

    Output columns are ``bundle``, ``member``, ``member_no``, ``line_offset``, ``content`` and ``fault``. Text is
    decoded as UTF-8, with U+FFFD for invalid bytes. Members are deduplicated by name, keeping the last. A member
    larger than ``piece_bytes`` is split into multiple rows at line boundaries, so it need not fit in memory.
    An archive that cannot be fully read produces a single row with a ``fault`` and a null member.
    """
    read_chunks = partial(
        containers.tar_pieces, partial(containers.line_pieces, size=piece_bytes)
    )
    return _filter_valid_chunks(
        _map_on_executors(
            _select_archives(archives_df, ".tar.gz"),
            ["bundle"],
            read_chunks,
            _CHUNK_SCHEMA,
        ),
        scratch,
    )


def unpack_zips(
    archives_df: DataFrame,
    piece_bytes: int | None = CHUNK_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Unpack the ``.zip`` files in ``archives_df``, with the same output format as ``unpack_tars``."""
    return _filter_valid_chunks(
        read_zip_chunks(
            list_zip_members(archives_df),
            partial(containers.line_pieces, size=piece_bytes),
        ),
        scratch,
    )


def unpack_zipped_csv(
    archives_df: DataFrame,
    piece_bytes: int = CHUNK_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Like ``unpack_zips``, but never split inside a quoted field. ``line_offset`` counts CSV records."""
    return _filter_valid_chunks(
        read_zip_chunks(
            list_zip_members(archives_df),
            partial(containers.record_pieces, size=piece_bytes),
        ),
        scratch,
    )


def list_zip_members(archives_df: DataFrame) -> DataFrame:
    """List the members of each ``.zip`` file with their sizes and byte ranges, without decompressing them."""
    return _map_on_executors(
        _select_archives(archives_df, ".zip"),
        ["bundle"],
        containers.zip_directory,
        _DIRECTORY_SCHEMA,
    )


def read_zip_chunks(members_df: DataFrame, chunker: containers.Chunker) -> DataFrame:
    """Decompress the members from ``list_zip_members`` in parallel, reading only each member's byte range."""
    return _map_on_executors(
        members_df,
        ["bundle", "member_no"],
        partial(containers.zip_pieces, chunker),
        _CHUNK_SCHEMA,
    )


def readable_members(unpacked_df: DataFrame) -> DataFrame:
    """Return the members of archives that were read successfully."""
    return unpacked_df.where(F.col("fault").isNull()).drop("fault")


def unreadable_archives(unpacked_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one finding for each archive that could not be read."""
    corrupt_df = unpacked_df.where(F.col("fault").isNotNull())
    return as_findings(
        corrupt_df,
        "unreadable_archive",
        ERROR,
        subject=F.col("bundle"),
        detail=F.col("fault"),
        keep=keep,
    )


def member_path() -> Column:
    """Return a member's display path: ``<bundle>/<member>``."""
    return F.concat_ws("/", "bundle", "member")


def member_lines(members_df: DataFrame) -> DataFrame:
    """Explode each member into lines numbered from 1. ``terminated`` flags lines that have a line ending.

    An empty member produces one row with ``line_no`` 0 and a null line, so it is not dropped.
    """
    key_columns = ["bundle", "member", "member_no"]
    split_df = members_df.select(
        *key_columns, "line_offset", split_lines(F.col("content")).alias("parts")
    )
    exploded_df = split_df.withColumn("last", F.size("parts") - 1).select(
        *key_columns,
        "line_offset",
        "last",
        F.posexplode_outer("parts").alias("position", "line"),
    )
    is_terminated = F.col("position") < F.col("last")
    is_line = is_terminated | (F.col("line") != "")
    return exploded_df.where(is_line | (F.col("last") == 0)).select(
        *key_columns,
        F.when(is_line, F.col("line_offset") + F.col("position") + 1)
        .otherwise(0)
        .alias("line_no"),
        F.when(is_line, F.col("line")).alias("line"),
        is_terminated.alias("terminated"),
    )


def _select_archives(archives_df: DataFrame, suffix: str) -> DataFrame:
    source_column = "location" if "location" in archives_df.columns else "content"
    return archives_df.where(F.col("file_name").endswith(suffix)).select(
        F.col("file_name").alias("bundle"), source_column
    )


def _map_on_executors(
    df: DataFrame,
    key: Sequence[str],
    map_fn: Callable[[dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    # Repartition to reduce skew: a sender's large archives tend to be co-located, and compressed data is cheap to shuffle.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *key)
    return repartitioned_df.mapInArrow(
        partial(containers.run, map_fn, to_arrow_schema(StructType.fromDDL(schema))),
        schema,
    )


def _filter_valid_chunks(chunks_df: DataFrame, scratch: Scratch | None) -> DataFrame:
    """Materialize ``chunks_df`` and use its status rows to drop chunks of corrupt archives and superseded members."""
    scratch = scratch or Scratch(chunks_df.sparkSession)
    materialized_df = scratch.keep(
        chunks_df.withColumn("is_remark", F.isnull("member")), partition_by="is_remark"
    )
    status_by_archive = materialized_df.where("is_remark").groupBy("bundle")
    status_df = scratch.keep(
        status_by_archive.agg(
            F.min("fault").alias("fault"), F.max("replaced").alias("replaced")
        )
    )
    members_df = (
        materialized_df.where("NOT is_remark")
        .drop("fault", "replaced")
        .join(broadcast_if_small(status_df), "bundle", "left")
    )
    valid_df = members_df.where(
        "fault IS NULL AND array_contains(replaced, member_no) IS NOT TRUE"
    )
    member_no_sql = "member_no - coalesce(array_size(filter(replaced, place -> place < member_no)), 0) AS member_no"
    return valid_df.selectExpr(
        "bundle", "member", member_no_sql, "line_offset", "content"
    ).unionByName(
        status_df.where("fault IS NOT NULL").selectExpr(
            "bundle", "'' AS content", "fault"
        ),
        allowMissingColumns=True,
    )
