"""Tests for file listing, Avro staging and CSV parsing. All malformed rows are synthetic."""

from __future__ import annotations

import csv
import os
import random
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedworks.plans import avro_staging
from feedworks.plans.optin import OptinStore
from feedworks.plans.priming import prime_optin_state
from feedworks.sources import files
from feedworks.sources.avro_schemas import IncompatibleSchemaError, resolve
from feedworks.sources.csv_files import read_strict_csv
from feedworks.sources.feeds import EVENTS, LABELS, AvroFeeds
from feedworks.sources.stores import read_range
from tests.support import (
    row_multiset,
    configured,
    data_files,
    epoch_seconds,
    make_event,
    make_df,
    label,
    march,
    text,
)


def test_listing_includes_empty_markers_and_names_with_special_characters(
    spark, tmp_path
):
    root = tmp_path / "in box"
    (root / "deeper").mkdir(parents=True)
    for name, content in {
        "a b+c%20é.zip": b"x",
        "a b+c%20é.zip.done": b"",
        "deeper/d.zip": b"y",
    }.items():
        (root / name).write_bytes(content)
        os.utime(root / name, (0, epoch_seconds(march(10, 2, 30))))
    with mock.patch.object(
        type(spark.range(1)), "inputFiles", side_effect=AssertionError
    ):
        inbox = files.read_bundle_folder(spark, str(root))
        all_files = files.list_files(spark, str(root))
    (root / "too late").touch()
    assert row_multiset(
        (row.file_name, row.arrived_ts, read_range(row.location))
        for row in inbox.collect()
    ) == row_multiset(
        [
            ("a b+c%20é.zip", march(10, 2, 30), b"x"),
            ("a b+c%20é.zip.done", march(10, 2, 30), b""),
        ]
    )
    assert row_multiset(all_files, "path", "size") == row_multiset(
        [("a b+c%20é.zip", 1), ("a b+c%20é.zip.done", 0), ("deeper/d.zip", 1)]
    )
    assert files.list_files(spark, str(root), ["absent"]).isEmpty()


def test_manifest_paths_cannot_escape_landing_folder(spark, tmp_path):
    for name in ("secret", "landing/feeds/a/file", "landing/feeds/b/file"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    listed_files = make_df(
        spark,
        "file_path string",
        zip(["feeds/a/file", "../secret", "feeds/../../secret", "feeds//b/file", None]),
    )
    assert row_multiset(
        AvroFeeds(spark, str(tmp_path / "landing")).files_beside(listed_files), "path"
    ) == row_multiset([("feeds/a/file",)])


def write_avro(df, path):
    df.write.format(files.AVRO_FORMAT).save(str(path))
    return [str(path)]


@pytest.mark.parametrize("root_name", ["landé", "land ing"])
def test_feed_read_restores_source_paths_omitted_from_parquet_copy(
    spark, tmp_path, scratch, root_name
):
    root, expected = tmp_path / root_name, []
    for auction_id, folder in enumerate(["plain", "a+é", "a b+c%20é"]):
        row = label(auction_id, march(1), "pcc", "x")
        write_avro(
            make_df(spark, "auction_labels", [row] * 2).drop("file_path").coalesce(1),
            root / folder,
        )
        expected += [
            (*row[:-1], str(file.relative_to(root)))
            for file in data_files(root / folder)
        ] * 2
    df = AvroFeeds(spark, str(root)).read(
        LABELS, make_df(spark, "auction_labels", expected), scratch
    )
    assert row_multiset(df) == row_multiset(expected)
    assert "file_path" not in spark.read.parquet(*df.inputFiles()).columns


def test_staging_quarantines_rows_missing_required_values(spark, tmp_path, warehouse):
    events = make_df(
        spark,
        "ad_events",
        [make_event(2**63 - 1, march(1)), make_event(2, march(1), tag_id=None)],
    )
    labels = make_df(
        spark,
        "auction_labels",
        [label(3, march(1), "pcc", ""), label(4, march(1), "pcc", None, "g")],
    )
    paths = {
        EVENTS: write_avro(events.withColumn("unknown", F.lit(1)), tmp_path / "events"),
        LABELS: write_avro(labels, tmp_path / "labels"),
    }
    staging = avro_staging.FeedStaging(spark, warehouse)
    staging.load(paths)
    staging.load(paths)
    assert row_multiset(staging.summary()) == row_multiset(
        [
            (EVENTS.name, "f", 1, 1, 2**63 - 1, 2**63 - 1),
            (LABELS.name, "f", 1, 0, 3, 3),
            (LABELS.name, "g", 0, 1, None, None),
        ]
    )
    assert row_multiset(
        staging.rejected[EVENTS].read(), "missing_column"
    ) == row_multiset([("tag_id",)])


def test_append_preserves_logical_types_and_existing_files(spark, tmp_path, warehouse):
    schema = "transaction_dt date, event_ts timestamp_ntz"
    rows = [(date(2024, 3, 10), datetime(2024, 3, 10, 2, 30, 0, 7)), (None, None)]
    paths = write_avro(make_df(spark, schema, rows), tmp_path / "delivery")
    table = avro_staging.get_transaction_table(spark, warehouse)
    avro_staging.append_delivery(table, paths, "first")
    initial_files = data_files(warehouse)
    avro_staging.append_delivery(table, paths, "second")
    avro_staging.append_delivery(table, paths, "second")
    assert row_multiset(table.read()) == row_multiset(rows * 2)
    assert initial_files < data_files(warehouse)


def test_append_widens_types_and_writes_nothing_for_incompatible_schemas(
    spark, tmp_path, warehouse
):
    table = avro_staging.get_transaction_table(spark, warehouse)

    def write_and_append(delivery_name, *projections):
        paths = [
            write_avro(
                spark.sql(f"SELECT {projection}"), tmp_path / f"{delivery_name}{i}"
            )[0]
            for i, projection in enumerate(projections)
        ]
        avro_staging.append_delivery(table, paths, delivery_name)

    write_and_append(
        "first",
        "1 AS impressions, array(named_struct('cost', 2)) AS slots, 'a' AS note",
    )
    initial_files = data_files(warehouse)
    write_and_append(
        "second",
        f"{2**40} AS impressions",
        "3 AS Impressions, array(named_struct('id', 7, 'cost', 0.5F)) AS slots",
    )
    stored_files = data_files(warehouse)
    for incompatible in (["'many' AS impressions"], ["1 AS extra", "true AS extra"]):
        with pytest.raises(IncompatibleSchemaError, match="impressions|extra"):
            write_and_append(f"third{len(incompatible)}", *incompatible)
    assert initial_files < stored_files == data_files(warehouse)
    assert table.read().dtypes == [
        ("impressions", "bigint"),
        ("slots", "array<struct<cost:double,id:int>>"),
        ("note", "string"),
    ]
    assert row_multiset(
        table.read().selectExpr("impressions", "slots[0].cost", "slots[0].id", "note")
    ) == row_multiset(
        [(1, 2.0, None, "a"), (2**40, None, None, None), (3, 0.5, 7, None)]
    )


def test_type_resolution_follows_avro_promotion_rules(spark):
    def resolve_ddl(*types):
        return resolve(*map(DataType.fromDDL, types)).simpleString()

    promotions = {
        ("float", "double"): "double",
        ("string", "binary"): "binary",
        ("decimal(9,2)", "decimal(5,2)"): "decimal(9,2)",
    }
    promotions["map<string,int>", "map<string,bigint>"] = "map<string,bigint>"
    assert all(
        resolve_ddl(*pair) == resolve_ddl(*reversed(pair)) == wider_type
        for pair, wider_type in promotions.items()
    )
    for pair in [
        ("date", "int"),
        ("timestamp", "timestamp_ntz"),
        ("decimal(9,2)", "decimal(9,3)"),
        ("array<int>", "int"),
    ]:
        with pytest.raises(IncompatibleSchemaError):
            resolve_ddl(*pair)


@pytest.mark.parametrize("range_bytes", [7, 1000])
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    values = [
        "".join(
            rng.choices(['"', "\n", "\r\n", ",", "é", " "], k=rng.choice([1, 3, 40]))
        )
        for _ in range(300)
    ]
    rows = [(value, index, rng.choice(values)) for index, value in enumerate(values)]
    for name, line_ending in (("unix", "\n"), ("windows", "\r\n")):
        with (tmp_path / name).open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("a\nheader", "n", "b"), *rows, ()]
            )
            file.write("no,0,line end")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}):
        df = read_strict_csv(spark, str(tmp_path), "a string, n int, b string")
    actual = df.withColumn("task", F.spark_partition_id()).collect()
    assert row_multiset(row[:3] for row in actual) == row_multiset(
        [*rows, ("no", 0, "line end")] * 2
    )
    assert len({row.task for row in actual}) > 4


def test_stray_quotes_raise_instead_of_merging_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(text("a,b", '1,5" disk', '2,3" disk'))
    with pytest.raises(Exception, match="a quote is out of place"):
        read_strict_csv(spark, str(tmp_path / "a.csv"), "a int, b string").collect()


@pytest.mark.parametrize(
    ("lines", "fault"),
    [
        (['a,"b', "1,x", "2,y"], "never closed"),
        (["a,b", "1,x", '2,"y', "3,z"], "never closed"),
        (['a,size in "', "1,x", '2,5"', "3,z"], "out of place"),
    ],
)
def test_unclosed_quote_raises_instead_of_dropping_rows(spark, tmp_path, lines, fault):
    (tmp_path / "a.csv").write_text(text(*lines))
    with pytest.raises(Exception, match=f"a quote is {fault}"):
        read_strict_csv(spark, str(tmp_path), "a int, b string").collect()


def test_csv_reader_accepts_bom_and_header_only_files(spark, tmp_path):
    contents = {
        "marked": '\ufeff"a","b"\r\n1,x\r\n',
        "ended": "a,b\n",
        "unended": "a,b",
        "empty": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    assert row_multiset(
        read_strict_csv(spark, str(tmp_path), "a int, b string")
    ) == row_multiset([(1, "x")])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a\t",
        "a,b",
        '"',
        'a""b',
        "\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
        "",
        " ",
        None,
        "null",
        "é",
    ]
    schema = "a string, ts timestamp_ntz, b string"
    rows = [(v, datetime(2024, 3, 10, 2, 30, 0, 5), v) for v in values]
    make_df(spark, schema, rows).write.options(**files.CSV_DIALECT).csv(
        str(tmp_path / "csv")
    )
    assert row_multiset(
        read_strict_csv(spark, str(tmp_path / "csv"), schema)
    ) == row_multiset(rows)


def test_large_csv_without_multiline_values_is_split_across_tasks(spark, tmp_path):
    values = [" a\t", "a,b", '"', 'a""b', "\\", '\\"', "#a", "", " ", None, "null", "é"]
    schema = "a string, n int, b string"
    rows = [(value, index, value) for value in values for index in range(500)]
    make_df(spark, schema, rows).coalesce(1).write.options(**files.CSV_DIALECT).csv(
        str(tmp_path / "csv")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_strict_csv(spark, str(tmp_path / "csv"), schema).withColumn(
            "task", F.spark_partition_id()
        )
        assert row_multiset(df, "a", "n", "b") == row_multiset(rows)
        assert len(row_multiset(df, "task")) > 4


@pytest.mark.parametrize(
    "malformed",
    ["x,1,f.csv,2024-03-01 00:00:00", "2,1,f.csv", "2,1,f.csv,2024-03-01 00:00:00,x"],
)
def test_malformed_row_fails_load_and_preserves_existing_tables(
    spark, tmp_path, warehouse, malformed
):
    store = OptinStore(spark, warehouse)
    valid_row = "1,1,f.csv,2024-03-01 00:00:00"
    for table in store.state_tables:
        (tmp_path / table.name).mkdir()
    (tmp_path / "optin_header" / "a.csv").write_text(text("a,b,c,d", valid_row))
    prime_optin_state(str(tmp_path), store)
    (tmp_path / "optin_header" / "b.csv").write_text(
        text("a,b,c,d", valid_row, malformed)
    )
    (tmp_path / "agency_vendor_last" / "a.csv").write_text(
        text("a,b,c,d,e,f", "1,AB12,AIR,X1,1,1")
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        prime_optin_state(str(tmp_path), store)
    assert row_multiset(store.summary()) == row_multiset(
        [("optin_header", 1, 1, 1, 1, 0)]
    )
