from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedworks.scratch import Scratch, get_checkpoint_dir
from feedworks.sinks import extracts
from feedworks.sinks.tables import (
    DatePartitionedTable,
    AppendOnlyTable,
    RunLedger,
    Table,
    VersionedTable,
)
from tests.support import row_multiset, data_files, make_df, text

ONE, TWO, THREE = (date(2024, 3, day) for day in (1, 2, 3))


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def test_rerun_overwrites_its_previous_append(spark, warehouse):
    table = AppendOnlyTable(spark, warehouse, "n bigint")
    assert (table.has_run("a"), table.read().count()) == (False, 0)
    table.append(make_numbers_df(spark, 1), "a")
    table.append(make_numbers_df(spark, 2), "b")
    table.append(make_numbers_df(spark, 3), "b")
    assert (
        row_multiset(table.read())
        == row_multiset(spark.read.parquet(warehouse), "n")
        == row_multiset([(1,), (3,)])
    )
    assert row_multiset(table.read_run("a")) == row_multiset([(1,)])


def test_versioned_table_supports_self_overwrite_and_survives_failed_write(
    spark, warehouse
):
    table = VersionedTable(spark, warehouse, "n bigint")
    assert table.current() is None
    table.replace(make_numbers_df(spark, 1, 2))
    table.replace(table.current().read().filter("n = 2"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.current()
            .read()
            .select(F.raise_error("made to fail").cast("bigint").alias("n"))
        )
    assert row_multiset(table.current().read()) == row_multiset([(2,)])


def test_partitions_support_self_overwrite_and_survive_failed_write(spark, warehouse):
    table = Table(spark, warehouse, "n bigint", {"ten": "n div 10"})
    table.replace(make_numbers_df(spark, 1, 11, 21))
    untouched_files = data_files(table.folder([2]))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.read().selectExpr("if(n = 11, raise_error('made to fail'), n) AS n"),
            [(0,), (1,)],
        )
    assert row_multiset(spark.read.parquet(warehouse), "n") == row_multiset(
        zip([1, 11, 21])
    )
    table.replace(
        table.read([(0,)]).selectExpr("explode(array(n + 1, n + 2, n + 30)) AS n"),
        [(1,)],
    )
    table.delete(F.expr("n IN (3, 31)"))
    assert row_multiset(spark.read.parquet(warehouse), "n") == row_multiset(
        zip([2, 21])
    )
    assert data_files(table.folder([2])) == untouched_files


def test_run_number_advances_only_after_ledger_entry_is_committed(spark, warehouse):
    ledger = RunLedger(spark, warehouse, "run_dt date, n bigint")
    assert (ledger.last(), ledger.entry(0).n) == (0, None)
    ledger.finish(1, run_dt=ONE)
    with pytest.raises(Exception, match="made to fail"):
        ledger.finish(2, n=F.raise_error("made to fail").cast("bigint"))
    assert (ledger.last(), tuple(ledger.entry(1))) == (1, (ONE, None))
    ledger.finish(2, n=7)
    assert (ledger.last(), row_multiset(spark.read.parquet(warehouse), "run", "n")) == (
        2,
        row_multiset([(1, None), (2, 7)]),
    )


def test_writes_reject_invalid_run_names_and_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="run name"):
        AppendOnlyTable(spark, warehouse, "n bigint").append(
            make_numbers_df(spark, 1), "../elsewhere"
        )
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        Table(spark, warehouse, "n bigint, m bigint").replace(make_numbers_df(spark, 1))


def test_replace_days_overwrites_or_clears_only_specified_partitions(spark, warehouse):
    schema = "day date, n bigint"
    table = DatePartitionedTable(spark, warehouse, schema, "day")
    table.replace_days(
        make_df(spark, schema, [(ONE, 1), (TWO, 2), (TWO, 2), (THREE, 3)])
    )
    untouched_files = data_files(f"{warehouse}/day={ONE}")
    table.replace_days(make_df(spark, schema, [(TWO, 20)]), [TWO, THREE])
    assert (
        row_multiset(table.read())
        == row_multiset(spark.read.parquet(warehouse), "day", "n")
        == row_multiset([(ONE, 1), (TWO, 20)])
    )
    assert data_files(f"{warehouse}/day={ONE}") == untouched_files


def test_upsert_reads_only_affected_partitions(spark, warehouse):
    table = Table(spark, warehouse, "k int, v string", {"odd": "k % 2"})
    table.replace(make_df(spark, table.schema, [(1, "a"), (2, "b"), (3, "c")]))
    change = table.upserted(make_df(spark, table.schema, [(1, "d"), (5, "e")]), ["k"])
    assert (row_multiset(change.rows, "k", "v"), change.partitions) == (
        row_multiset([(1, "d"), (3, "c"), (5, "e")]),
        [(1,)],
    )


def test_each_extract_contains_header_and_only_its_own_rows(spark, tmp_path):
    def read_extract(name):
        return [file.read_text() for file in data_files(tmp_path / f"file_name={name}")]

    schema = "file_name string, a string, b int"
    extracts.write_extracts(
        make_df(spark, schema, [("x", "old", 0), ("y", ' a|"b', None)]),
        str(tmp_path),
        delimiter="|",
    )
    extracts.write_extracts(
        make_df(spark, schema, [("x", "new", 1)]), str(tmp_path), delimiter="|"
    )
    extracts.write_empty_extracts(
        make_df(spark, "file_name string", [("z",)]),
        ["a", "b"],
        str(tmp_path),
        delimiter="|",
    )
    assert [read_extract(name) for name in "xyz"] == [
        [text("a|b", "new|1")],
        [text("a|b", '" a|""b"|')],
        [text("a|b")],
    ]


def test_report_with_row_limit_is_single_sorted_gzip_file(spark, tmp_path):
    extracts.write_report(make_numbers_df(spark, 3, 1, 2), str(tmp_path), "report", 2)
    assert [gzip.decompress(file.read_bytes()) for file in data_files(tmp_path)] == [
        b"n\n1\n2\n"
    ]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert row_multiset(scratch.keep(make_numbers_df(spark, 1))) == row_multiset(
            [(1,)]
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
