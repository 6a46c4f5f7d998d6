"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import gzip
import io
import json
import tarfile
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.operators.snapshots import REQUIRED_MEMBERS
from feedworks.sinks.tables import Table
from feedworks.sources.archives import MEMBER_SCHEMA
from feedworks.sources.tables import SCHEMAS

OPEN_END_TS = "9999-12-31 00:00:00"
RULE_HEADER = "REGION_CODE,COUNTRY_CODE,AGENCY_CODE,VENDOR_TYPE,VENDOR_CODE,ACTION_CODE"

Row = Sequence | Mapping
Members = Mapping[str, str | bytes] | Iterable[tuple[str, str | bytes]]


def _to_arrow_table(schema: str, rows: Iterable[Row]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name; missing keys become null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_rows(path: Path, schema: str, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over every input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def _value_types(rows: Iterable[Sequence]) -> set[tuple[int, type]]:
    """Return (column index, type) pairs. Types are compared too because Python treats 1, 1.0 and True as equal."""
    return {(index, type(value)) for row in rows for index, value in enumerate(row)}


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    cursor = connection.execute(sql)
    expected_columns = [column[0] for column in cursor.description]
    assert df.columns == expected_columns, f"{df.columns} instead of {expected_columns}"
    actual = row_multiset(df)
    expected = row_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    assert _value_types(actual) == _value_types(
        expected
    ), f"{_value_types(actual) ^ _value_types(expected)} differ"


@contextmanager
def stopped_before(table_name: str) -> Iterator[None]:
    """Simulate a crash by failing the enclosed job just before it writes ``table_name``."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options: object) -> None:
        if table_name in path.split("/"):
            raise InterruptedError("stopped for the test")
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def stopped_inside(table: Table) -> Iterator[None]:
    """Fail the enclosed job while it overwrites ``table``, after deleting old rows but before writing new ones."""
    original_replace = Table.replace

    def truncate_and_fail(
        target: Table, df: DataFrame, *args: object, **kwargs: object
    ) -> None:
        if target.path != table.path:
            return original_replace(target, df, *args, **kwargs)
        original_replace(target, df.limit(0), *args, **kwargs)
        raise InterruptedError("stopped for the test")

    with mock.patch.object(Table, "replace", truncate_and_fail), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit they revert to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def _as_bytes(members: Members) -> list[tuple[str, bytes]]:
    pairs = members.items() if isinstance(members, Mapping) else members
    return [
        (name, content.encode() if isinstance(content, str) else content)
        for name, content in pairs
    ]


def pack_tar(members: Members) -> bytes:
    """Build a tar.gz archive from ``members``. Names ending in a slash become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in _as_bytes(members):
            entry = tarfile.TarInfo(name)
            entry.size, entry.type = len(content), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def pack_zip(members: Members) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in _as_bytes(members):
            archive.writestr(name, content)
    return buffer.getvalue()


def _read_tar(archive_bytes: bytes) -> dict[str, bytes]:
    with tarfile.open(fileobj=io.BytesIO(gzip.decompress(archive_bytes))) as archive:
        return {
            entry.name: archive.extractfile(entry).read()
            for entry in archive
            if entry.isfile()
        }


def _read_zip(archive_bytes: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(archive_bytes)) as archive:
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }


def unpack_in_python(folder: Path, suffix: str) -> Iterator[tuple[str, str, int, str]]:
    """Yield (bundle, member, member number, text) for each member of the readable archives in ``bundle_files``."""
    for bundle in pq.read_table(folder / "bundle_files.parquet").to_pylist():
        if bundle["file_name"].endswith(suffix):
            try:
                members = (_read_zip if suffix == ".zip" else _read_tar)(
                    bundle["content"]
                )
            except (EOFError, OSError, tarfile.TarError, zipfile.BadZipFile):
                continue
            for member_no, (member, content) in enumerate(members.items(), start=1):
                yield bundle["file_name"], member, member_no, content.decode(
                    errors="replace"
                )


def text(*lines: str) -> str:
    return "".join(f"{line}\n" for line in lines)


def make_members_df(
    spark: SparkSession, bundles: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Build a DataFrame of unpacked archive members from a ``{bundle: {member: text}}`` mapping."""
    rows = [
        (bundle, member, member_no, 0, content)
        for bundle, members in bundles.items()
        for member_no, (member, content) in enumerate(members.items(), start=1)
    ]
    return make_df(spark, MEMBER_SCHEMA, rows)


def snapshot_name(source: str, day: int, hour: int = 4) -> str:
    return f"{source}_PROD_202403{day:02d}{hour:02d}0000_REFERENCE.tar.gz"


def snapshot(**lines_by_member: Sequence[str]) -> dict[str, str]:
    """Build the members and audit sidecar files of a valid snapshot from comma-delimited lines per member."""
    members = {}
    for member in REQUIRED_MEMBERS:
        rows = [
            line.replace(",", "|^")
            for line in lines_by_member.get(member.removesuffix(".txt"), [])
        ]
        members |= {member: text("HEADER", *rows), f"{member}.aud": f"{len(rows)}\n"}
    return members


def march(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, second)


def epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def make_event(
    auction_id: int, timestamp: datetime, file_path: str = "f", **overrides: int | None
) -> dict:
    """Build an event row that defaults to an impression of campaign 1 on tag 1, then apply ``overrides``."""
    ids = dict.fromkeys(
        (
            "publisher_id",
            "site_id",
            "tag_id",
            "insertion_order_id",
            "line_item_id",
            "creative_id",
        ),
        1,
    )
    row = {
        "auction_id_64": auction_id,
        "date_time": epoch_seconds(timestamp),
        "is_imp": 1,
        "is_click": 0,
        "file_path": file_path,
    }
    return row | ids | overrides


def label(
    auction_id: int,
    timestamp: datetime,
    key: str,
    value: str | None,
    file_path: str = "f",
) -> tuple:
    return auction_id, epoch_seconds(timestamp), key, value, file_path


def make_manifest(
    feed: str,
    hour: datetime,
    file_names: Sequence[str] = (),
    *,
    version: int = 1,
    arrived: datetime | None = None,
) -> tuple:
    """Build a landing file row for a manifest that lists ``feeds/<name>`` for each of ``file_names``."""
    body = json.dumps(
        {"path": "/feeds", "files": [{"name": name} for name in file_names]}
    )
    return (
        f"manifests/{feed}-1-{hour:%Y%m%d%H}-{version:014d}.json",
        arrived or hour,
        body,
    )


def make_lookup(name: str, *lines: str) -> tuple:
    return f"lookups/{name}.csv", march(1), text("header", *lines)
