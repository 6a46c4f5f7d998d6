"""Compute distinct dates, maximums and global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.scratch import Scratch


def distinct_dates_array(df: DataFrame, date_column: str) -> Column:
    """Return the distinct dates as an ascending array. Its size is bounded by the date range, not the row count."""
    return (
        df.select(date_column)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_column)))
        .scalar()
    )


def collect_distinct_dates(df: DataFrame, date_column: str) -> set[date]:
    """Collect the distinct dates to the driver, for jobs that select partitions by date."""
    return {row[0] for row in df.select(date_column).distinct().collect()}


def scalar_max(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery, for use in an expression over any DataFrame."""
    return df.agg(F.max(column)).scalar()


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, scratch: Scratch
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers starting at 1, ordered by ``order_by``.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it.
    Range bounds are sampled, so the sorted rows are materialized before counting to prevent a recomputed
    task from moving rows between partitions. Only one summary row per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = scratch.keep(
        sorted_df.withColumns(
            {
                "range_no": F.spark_partition_id(),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("range_no").agg(F.min("place"), F.count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    for (partition_id, min_row_id, _), start_number in zip(
        partition_stats, start_numbers, strict=False
    ):
        offsets[partition_id] = start_number - min_row_id
    row_number = F.col("place") + F.get(F.lit(offsets), F.col("range_no"))
    return indexed_df.select(*df.columns, row_number.alias(output_column))
