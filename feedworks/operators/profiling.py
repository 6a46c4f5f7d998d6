"""Column-level profiling of newly loaded tables, used for load sign-off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import empty_frame, union_all, values_frame

_PROFILE_KEY = ("table_name", "column_name", "column_type")


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and the row, null and distinct counts of every column in ``tables``."""
    melted_dfs = [
        empty_frame(
            spark,
            "table_name string, column_name string, column_type string, value string, weight int",
        )
    ]
    # Pad with a zero-weight row of nulls so the columns of an empty table still appear in the result.
    padding = values_frame(spark, [0], "weight", "int")
    for table_name, df in tables.items():
        padded = df.withColumn("weight", F.lit(1)).unionByName(
            padding, allowMissingColumns=True
        )
        cell_structs = F.array(
            *(_build_cell_struct(table_name, *column) for column in df.dtypes)
        )
        melted_dfs.append(padded.select(F.inline(cell_structs), "weight"))
    value_counts = (
        union_all(melted_dfs)
        .groupBy(*_PROFILE_KEY, "value")
        .agg(F.sum("weight").alias("rows"))
    )
    return value_counts.groupBy(*_PROFILE_KEY).agg(
        F.sum("rows").alias("rows_loaded"),
        F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def _build_cell_struct(table_name: str, column_name: str, type_name: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0; otherwise these equal values would cast to different strings.
    value = F.col(column_name) + 0.0 if type_name == "double" else F.col(column_name)
    key_values = (table_name, column_name, type_name.removesuffix("_ntz"))
    key_columns = (
        F.lit(key_value).alias(name)
        for name, key_value in zip(_PROFILE_KEY, key_values, strict=True)
    )
    return F.struct(*key_columns, value.cast("string").alias("value"))
