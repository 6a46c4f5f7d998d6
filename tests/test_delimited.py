"""Tests for parsing delimited files. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.sources.archives import unpack_zipped_csv, unpack_zips
from feedworks.sources.delimited import (
    infer_types,
    parse_plain,
    split_quoted_records,
    unquote,
)
from tests.support import row_multiset, make_df, pack_zip, text


def files(spark, *contents):
    return make_df(spark, "file int, content string", list(enumerate(contents)))


def test_parse_plain_maps_columns_by_position_and_treats_quotes_as_literals(spark):
    content = 'day,note\r\n2024-03-01, "a" \r\n\r\n,\n2024-02-30,x\n"2024,03",x\n2024-03-02,last'
    parsed_df, bad_lines_df = parse_plain(
        files(spark, content, "", "only a header"), {"day": "date", "note": "string"}
    )
    assert row_multiset(parsed_df) == row_multiset(
        [(0, date(2024, 3, 1), ' "a" '), (0, None, None), (0, date(2024, 3, 2), "last")]
    )
    assert row_multiset(bad_lines_df, "line_no", "fault") == row_multiset(
        [(5, "day is not a date"), (6, "wrong field count")]
    )


def test_partial_delimiter_is_treated_as_text(spark):
    parsed_df = parse_plain(
        files(spark, text("h", "a||^^b")), {"left": "string", "right": "string"}, "|^"
    ).rows
    assert row_multiset(parsed_df) == row_multiset([(0, "a|", "^b")])


def test_skips_header_only_in_first_chunk(spark):
    chunks_df = make_df(
        spark,
        "line_offset bigint, content string",
        [(0, text("h", "1")), (2, text("2", "x"))],
    )
    parsed_df, bad_lines_df = parse_plain(chunks_df, {"n": "bigint"})
    assert (row_multiset(parsed_df), row_multiset(bad_lines_df, "line_no")) == (
        row_multiset([(1,), (2,)]),
        row_multiset([(4,)]),
    )


def test_infers_types_from_all_valid_lines(spark):
    content = text(
        "h", "1,1,true,2024-01-01,1,", "-2,1.5,,2024-01-02,true,", "short,line"
    )
    types = infer_types(files(spark, content), list("abcdef"))
    assert list(types.values()) == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
        "string",
    ]


def read_quoted(spark, contents):
    records_df = split_quoted_records(files(spark, *contents))
    return sorted(
        map(
            tuple,
            records_df.withColumn("fields", F.transform("fields", unquote)).collect(),
        )
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", " ", "a", "é"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_quoted_records_match_csv_module(spark, contents):
    expected = [
        (file_id, record_no, record)
        for file_id, content in enumerate(contents)
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        )
    ]
    assert read_quoted(spark, contents) == expected


def test_long_fields_and_records_are_not_truncated(spark):
    value = 'a"\n' * 100_000
    quoted = '"' + value.replace('"', '""') + '"'
    assert read_quoted(spark, [quoted + ",x" * 50_000]) == [
        (0, 0, [value, *["x"] * 50_000])
    ]


def test_chunking_preserves_zipped_csv_records(spark):
    rng = Random(1)
    members = {
        f"{i}.csv": "".join(rng.choices('aé,,"\n\n\r', k=rng.choice([0, 600])))
        for i in range(30)
    }
    bundles_df = make_df(spark, "bundle_files", [("a.zip", None, pack_zip(members))])
    chunked_df = unpack_zipped_csv(bundles_df, piece_bytes=8)
    unchunked_df = unpack_zips(bundles_df, piece_bytes=None)
    assert (
        chunked_df.count()
        > 10 * len(members)
        == 10 * chunked_df.filter("line_offset = 0").count()
    )
    assert sorted(split_quoted_records(chunked_df).collect()) == sorted(
        split_quoted_records(unchunked_df).collect()
    )
