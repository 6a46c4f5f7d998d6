"""Delimited extracts for partners.

An extract is a ``file_name=<name>`` directory in an outbox. A small extract is a single file. A large one is
split into part files, each with a header, so no single task has to write all of a partner's data. Writing
the same name again overwrites only that extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from feedworks.sources.files import CSV_DIALECT


def write_extracts(
    df: DataFrame, outbox: str, *, delimiter: str = ",", folders: Sequence[str] = ()
) -> None:
    """Write all extracts in one pass, partitioned by ``file_name``.

    ``folders`` lists the parent partition columns, which appear in the path but not in the files.
    """
    _build_csv_writer(df.hint("rebalance", "file_name"), delimiter, folders).csv(outbox)


def replace_extracts(df: DataFrame, folder: str) -> None:
    """Like ``write_extracts``, but overwrite the whole directory, removing any other extracts."""
    _build_csv_writer(df.hint("rebalance", "file_name"), ",").option(
        "partitionOverwriteMode", "static"
    ).csv(folder)


def write_empty_extracts(
    file_names_df: DataFrame,
    columns: Sequence[str],
    outbox: str,
    *,
    delimiter: str = ",",
    folders: Sequence[str] = (),
) -> None:
    """Write a header-only extract for each ``file_name`` in ``file_names_df``."""
    headers_df = file_names_df.select(
        *folders, "file_name", *(F.lit(column).alias(column) for column in columns)
    )
    _build_csv_writer(headers_df, delimiter, folders).csv(outbox, header=False)


def write_report(
    df: DataFrame, outbox: str, name: str, max_rows: int | None = None
) -> None:
    """Write ``df`` as a gzipped, pipe-delimited report for manual review, sorted by all columns.

    If ``max_rows`` is set, write at most that many rows to a single file.
    """
    sorted_df = df.orderBy(*df.columns)
    writer = (sorted_df if max_rows is None else sorted_df.limit(max_rows)).write.mode(
        "overwrite"
    )
    writer.options(**CSV_DIALECT, sep="|", compression="gzip").csv(
        f"{outbox}/file_name={name}"
    )


def _build_csv_writer(
    df: DataFrame, delimiter: str, folders: Sequence[str] = ()
) -> DataFrameWriter:
    writer = df.write.partitionBy(*folders, "file_name").mode("overwrite")
    return writer.options(
        **CSV_DIALECT,
        sep=delimiter,
        compression="none",
        partitionOverwriteMode="dynamic",
    )
