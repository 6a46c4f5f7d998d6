"""Read CSV files of any size in parallel, including files with multiline values.

A line feed ends a record if and only if it follows an even number of quotes. Tasks count the quotes in
fixed-size byte ranges, and a running sum over each file's ranges locates the first record in each range.
Tasks then divide the splits between those offsets into records, which the JVM parses. Records are never shuffled.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.session import get_shuffle_partitions
from feedworks.sources.files import CSV_DIALECT, list_files
from feedworks.sources.stores import read_range

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RANGE_BYTES = 8 << 20
# Maximum size of a single value in both Spark and Arrow.
_MAX_SPLIT_BYTES = 2**31 - 1

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_RANGE_SCHEMA = "location string, start bigint, size bigint, quotes bigint, after_even bigint, after_odd bigint"


def read_strict_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the CSV files at ``path``, mapping columns by position and skipping each file's header and empty lines.

    Records end with LF or CRLF. Values are preserved exactly: an empty field is null and a quoted empty
    field is ``''``. The read fails on a malformed record or a quote inside an unquoted field.
    The header is validated too, since a stray quote there would silently drop the rows after it.
    """
    range_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_RANGE_BYTES,
    )
    splits_df = compute_record_splits(
        list_files(spark, path, recursive=False), range_bytes
    )
    raw_df = _repartition_ranges(splits_df).mapInArrow(
        _split_records, "ended binary, is_header boolean"
    )
    record = F.rtrim(F.make_valid_utf8(F.col("ended").cast("string")), F.lit("\r\n"))
    is_data_row = F.when(
        F.col("record").rlike(_RECORD), F.expr("record != '' AND NOT is_header")
    )
    quote_error = _raise_malformed_record(
        "a quote is out of place", F.left("record", F.lit(200))
    )
    records_df = raw_df.select("is_header", evaluate_once(record=record)).filter(
        is_data_row.otherwise(quote_error)
    )
    # With the default nullValue, Spark would also read a quoted empty field as null.
    options = {
        **CSV_DIALECT,
        "header": "false",
        "nullValue": "\0\0",
        "mode": "FAILFAST",
    }
    return records_df.select(F.inline(F.array(F.from_csv("record", schema, options))))


def compute_record_splits(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Compute record-aligned splits (``start``, ``end``) for each file. The first split contains only the header.

    An unclosed quote fails here, before a task can read the rest of the file as a single record.
    """
    start_offsets = F.explode(F.expr(f"sequence(0L, size - 1, {range_bytes})")).alias(
        "start"
    )
    ranges_df = (
        files_df.filter("size > 0")
        .select("location", start_offsets, "size")
        .withColumn("end", F.col("start") + range_bytes)
    )
    quote_counts_df = _repartition_ranges(ranges_df).mapInArrow(
        _count_quotes, _RANGE_SCHEMA
    )
    file_window = Window.partitionBy("location").orderBy("start")
    begins_in_quotes = (F.sum("quotes").over(file_window) - F.col("quotes")) % 2 == 1
    first_record_offset = F.when(begins_in_quotes, F.col("after_odd")).otherwise(
        F.col("after_even")
    )
    ends_in_quotes = F.sum("quotes").over(Window.partitionBy("location")) % 2 == 1
    split_offsets = F.array_compact(
        F.array(F.when(F.col("start") == 0, F.col("start")), first_record_offset)
    )
    validated_offsets = F.when(
        ends_in_quotes,
        _raise_malformed_record("a quote is never closed", F.col("location")),
    ).otherwise(split_offsets)
    splits_df = quote_counts_df.withColumn("cuts", validated_offsets).select(
        "location", F.explode("cuts").alias("start"), "size"
    )
    end = F.coalesce(F.lead("start").over(file_window), "size")
    size_check = F.when(
        end - F.col("start") > _MAX_SPLIT_BYTES,
        _raise_malformed_record("a record is too long", F.col("location")),
    )
    return splits_df.select("location", "start", size_check.otherwise(end).alias("end"))


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.repartition(get_shuffle_partitions(ranges_df.sparkSession))


def _raise_malformed_record(reason: str, context: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"MALFORMED_CSV_RECORD: {reason} in "), context)
    )


def _scan_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes, np.ndarray, np.ndarray]]:
    """Yield each range with its bytes, the offset after each line feed, and the quote count parity at each offset."""
    for batch in batches:
        for byte_range in batch.to_pylist():
            data = read_range(
                byte_range["location"], byte_range["start"], byte_range["end"]
            )
            line_ends, quote_offsets = (
                np.flatnonzero(np.frombuffer(data, np.uint8) == byte) for byte in b'\n"'
            )
            yield byte_range, data, line_ends + 1, np.searchsorted(
                quote_offsets, line_ends
            ) % 2


def _count_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range, data, line_starts, parities in _scan_ranges(batches):
        after_even, after_odd = (
            next(iter(line_starts[parities == parity] + byte_range["start"]), None)
            for parity in (0, 1)
        )
        stats = {
            "start": byte_range["start"],
            "size": byte_range["size"],
            "quotes": data.count(b'"'),
            "after_even": after_even,
            "after_odd": after_odd,
        }
        columns = {name: pa.array([value], pa.int64()) for name, value in stats.items()}
        yield pa.record_batch({"location": [byte_range["location"]]} | columns)


def _split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, data, line_starts, parities in _scan_ranges(batches):
        is_header = split["start"] == 0
        first_offset = (
            len(codecs.BOM_UTF8)
            if is_header and data.startswith(codecs.BOM_UTF8)
            else 0
        )
        offsets = np.concatenate(
            [[first_offset], line_starts[parities == 0], [len(data)]]
        ).astype(np.int32)
        records = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        yield pa.record_batch(
            {"ended": records, "is_header": pa.repeat(is_header, len(records))}
        )
