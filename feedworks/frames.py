"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.times import format_timestamp


def column_names(schema: str) -> tuple[str, ...]:
    """Parse column names from a flat DDL schema such as ``"id bigint, fare decimal(18,2)"``, without a SparkSession."""
    return tuple(re.findall(r"(?:^|,)\s*([A-Za-z_]\w*)\s", schema))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer recognizes as empty, so joins and unions with it can be optimized away."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS nothing) LIMIT 0"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def values_frame(
    spark: SparkSession, values: Iterable[object], column_name: str, data_type: str
) -> DataFrame:
    """Create a single-column DataFrame from a small, possibly empty, collection of ``values``."""
    values_array = F.lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values_array).alias(column_name)
    )


def date_range(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Create a single-column DataFrame with one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(
        0, max((end_date - start_date).days + 1, 0), numPartitions=1
    )
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(column_name)
    )


def format_timestamp_columns(df: DataFrame) -> DataFrame:
    """Format ``timestamp_ntz`` columns as strings, for clients that cannot represent the year-9999 sentinel."""
    return df.withColumns(
        {
            name: format_timestamp(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )
