from __future__ import annotations

import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedworks.frames import column_names, date_range, empty_frame
from feedworks.functions import parsing, text, times
from tests.support import make_df


def evaluate(spark, column_func, values, type_name="string"):
    df = make_df(spark, f"value {type_name}", [(value,) for value in values])
    return [row[0] for row in df.select(column_func(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            parsing.parse_bigint,
            {"7": 7, "-007": -7},
            ["1.0", " 1", "1\n", "9" * 19, "\N{ARABIC-INDIC DIGIT ONE}"],
        ),
        (parsing.parse_double, {"1": 1.0, "-.5": -0.5}, ["NaN", "1e3", "1,5", "."]),
        (parsing.parse_boolean, {"true": True, "false": False}, ["TRUE", "1", "yes"]),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "0000-01-01", "2024"],
        ),
        (
            parsing.parse_compact_date,
            {"00010101": date.min},
            ["20240230", "2024031", "202403011", "00000101"],
        ),
        (
            parsing.parse_timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
            ],
        ),
        (
            parsing.parse_compact_timestamp,
            {"20240310023000": datetime(2024, 3, 10, 2, 30)},
            ["20240310256000", "2024031002300", "20240310235960"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parser, good, bad):
    assert evaluate(spark, parser, [*good, *bad, "", None]) == [
        *good.values(),
        *[None] * (len(bad) + 2),
    ]


def test_whitespace_matches_unicode_definition():
    separator_controls = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - separator_controls
    )


def test_trim_preserves_inner_whitespace_and_bom(spark):
    values = [
        text.WHITE_SPACE + "a b" + text.WHITE_SPACE,
        "a\N{NO-BREAK SPACE}",
        "\N{BYTE ORDER MARK}a",
        "é",
        "",
        None,
    ]
    assert evaluate(spark, text.trim_space, values) == [
        "a b",
        "a",
        "\N{BYTE ORDER MARK}a",
        "é",
        "",
        None,
    ]


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    assert evaluate(spark, text.split_lines, ["a\r\r\nb\rc\nd\r"]) == [
        ["a\r", "b\rc", "d\r"]
    ]


def test_epoch_conversion_uses_utc_including_before_1970(spark):
    seconds = [-1, 0, 1710037800]
    assert evaluate(spark, times.epoch_date, seconds, "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2024, 3, 10),
    ]
    hours = [datetime(1969, 12, 31, 23), datetime(1970, 1, 1), datetime(2024, 3, 10, 2)]
    assert evaluate(spark, times.epoch_hour, seconds, "bigint") == hours


def test_first_whole_second_rounds_up(spark):
    values = [
        datetime(1970, 1, 1, 0, 0, 1),
        datetime(1970, 1, 1, 0, 0, 1, 1),
        datetime(1969, 12, 31, 23, 59, 58, 1),
    ]
    assert evaluate(spark, times.first_whole_second, values, "timestamp_ntz") == [
        1,
        2,
        -1,
    ]


def test_is_open_accepts_any_time_on_max_date(spark):
    end_timestamps = [
        datetime(9999, 12, 31),
        datetime.max,
        datetime(9999, 12, 30, 23, 59),
        None,
    ]
    assert evaluate(spark, times.is_open, end_timestamps, "timestamp_ntz") == [
        True,
        True,
        False,
        False,
    ]


def test_dataframe_helpers(spark):
    schema = "id bigint,\n fare decimal(18, 2), codes array<string>"
    assert (
        tuple(empty_frame(spark, schema).columns)
        == column_names(schema)
        == ("id", "fare", "codes")
    )
    assert date_range(spark, date(2024, 2, 28), date(2024, 3, 1), "day").count() == 3
    assert date_range(spark, date(2024, 3, 5), date(2024, 3, 1), "day").isEmpty()
