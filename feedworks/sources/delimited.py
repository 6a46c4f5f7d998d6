"""Parse delimited text in a ``content`` column using column expressions.

A *plain* file has one header line, no quoting and positional fields. A *quoted* file is
real-world CSV, parsed leniently. Spark's CSV reader suits neither: it reads paths, not columns, and
does not report the line number or field count of a malformed line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.functions.parsing import PARSERS
from feedworks.functions.text import field_at, split_fields, split_lines

BAD_LINE_SCHEMA = "line_no bigint, line string, fault string"
BAD_MEMBER_LINE_SCHEMA = f"bundle string, member string, {BAD_LINE_SCHEMA}"
WRONG_FIELD_COUNT = "wrong field count"

# Type inference picks the first of these types that can parse every value.
_INFERRED_TYPES = ("bigint", "double", "boolean", "date")

_RECORDS_PER_BLOCK = 1_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


class ParseResult(NamedTuple):
    """Parsed rows, plus the rejected lines with their ``line_no``, ``line`` and ``fault``."""

    rows: DataFrame
    bad_lines: DataFrame


def split_plain_lines(files_df: DataFrame, delimiter: str) -> DataFrame:
    """Explode ``content`` into one row per data line, with ``line_no``, ``line`` and ``fields``.

    Headers and empty lines are skipped. A large file may be chunked across several input rows,
    each with the number of preceding lines in ``line_offset``.
    """
    offset = F.col("line_offset") if "line_offset" in files_df.columns else F.lit(0)
    lines_df = files_df.select(
        *_file_columns(files_df),
        offset.cast("bigint").alias("line_offset"),
        F.posexplode(split_lines(F.col("content"))).alias("position", "line"),
    )
    line_no = F.col("line_offset") + F.col("position") + 1
    return lines_df.filter((line_no > 1) & (F.col("line") != "")).select(
        *_file_columns(files_df),
        line_no.alias("line_no"),
        "line",
        evaluate_once(fields=split_fields(F.col("line"), delimiter)),
    )


def parse_plain(
    files_df: DataFrame, column_types: Mapping[str, str], delimiter: str = ","
) -> ParseResult:
    """Parse plain files using ``column_types``, which maps each column name to a type in ``PARSERS``.

    Values are not trimmed and empty fields are null. A line is rejected if its field count is wrong or a
    value cannot be parsed as its type. File metadata columns are kept in both outputs.
    """
    reject_reason = F.when(F.size("fields") != len(column_types), WRONG_FIELD_COUNT)
    parsed_columns = []
    for index, (name, type_name) in enumerate(column_types.items()):
        text = field_at(F.col("fields"), index)
        value = PARSERS[type_name](text)
        parsed_columns.append(value.alias(name))
        if type_name != "string":
            reject_reason = reject_reason.when(
                text.isNotNull() & value.isNull(), f"{name} is not a {type_name}"
            )
    lines_df = split_plain_lines(files_df, delimiter).withColumn("fault", reject_reason)
    return ParseResult(
        rows=lines_df.filter(F.col("fault").isNull()).select(
            *_file_columns(files_df), *parsed_columns
        ),
        bad_lines=lines_df.filter(F.col("fault").isNotNull()).drop("fields"),
    )


def infer_types(
    files_df: DataFrame, column_names: Sequence[str], delimiter: str = ","
) -> dict[str, str]:
    """Infer each column's type from all its values in one pass. All-null columns default to string."""
    parsed_df = parse_plain(
        files_df, dict.fromkeys(column_names, "string"), delimiter
    ).rows

    def infer_column_type(name: str) -> Column:
        non_null_count = F.nullif(F.count(name), F.lit(0))
        candidates = (
            F.when(
                F.count(PARSERS[type_name](F.col(name))) == non_null_count, type_name
            )
            for type_name in _INFERRED_TYPES
        )
        return F.coalesce(*candidates, F.lit("string")).alias(name)

    return parsed_df.agg(*map(infer_column_type, column_names)).first().asDict()


def split_quoted_records(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per CSV record, with a zero-based ``record_no`` and its raw ``fields``.

    A record ends at an unquoted LF or CRLF, and empty lines are skipped. A field that starts with
    a quote may contain commas, line breaks and doubled quotes; use ``unquote`` to get its value.
    A large file may be chunked across several input rows, each with the number of preceding records in ``line_offset``.
    """
    all_records = F.regexp_extract_all("content", F.lit(_RECORD), 0)
    offset = F.col("line_offset") if "line_offset" in files_df.columns else F.lit(0)
    exploded_df = files_df.select(
        "*", F.posexplode(all_records).alias("place", "record")
    )
    records_df = exploded_df.select(
        *_file_columns(files_df), (offset + F.col("place")).alias("record_no"), "record"
    )
    # Only record splitting needs a whole chunk in one task. Repartition to parallelize the rest for large chunks.
    records_df = records_df.repartition(
        *_file_columns(files_df), F.floor(F.col("record_no") / _RECORDS_PER_BLOCK)
    )
    record = F.col("record")
    fields = F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1),
    ).otherwise(split_fields(record, ","))
    return records_df.select(
        *_file_columns(files_df), "record_no", evaluate_once(fields=fields)
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw CSV field. Text after the closing quote is kept unchanged."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _file_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name not in ("content", "line_offset")]
