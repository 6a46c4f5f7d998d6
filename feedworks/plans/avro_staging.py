"""Load Avro files into staging tables as is, without manifests."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.frames import union_all, values_frame
from feedworks.operators.facts import sum_measure_exprs
from feedworks.session import run_concurrently
from feedworks.sinks.tables import AppendOnlyTable, Table
from feedworks.sources.avro_schemas import (
    read_with_merged_schema,
    resolve,
    union_with_merged_schema,
)
from feedworks.sources.feeds import FEEDS, Feed
from feedworks.sources.files import read_avro


class FeedStaging:
    """A staging table and a quarantine table for each feed, under ``staging`` in the warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        root = f"{warehouse}/staging"
        self.spark = spark
        self.staged = {
            feed: Table(spark, f"{root}/{feed.name}", feed.schema) for feed in FEEDS
        }
        self.rejected = {
            feed: Table(
                spark,
                f"{root}/{feed.name}_quarantine",
                f"{feed.schema}, missing_column string",
            )
            for feed in FEEDS
        }

    def load(self, paths: Mapping[Feed, Sequence[str]]) -> None:
        """Overwrite each feed's tables with the rows of its Avro files, read with the declared schema.

        Rows missing a required value are quarantined. A null ``file_path`` defaults to the path
        of the source file.
        """
        writes = []
        for feed, feed_paths in paths.items():
            records = read_avro(self.spark, feed_paths, feed.schema)
            rows = records.withColumn(
                "file_path", F.coalesce("file_path", "_metadata.file_path")
            )
            rejected = rows.withColumn("missing_column", feed.missing_column()).dropna(
                subset="missing_column"
            )
            writes += [
                partial(self.staged[feed].replace, feed.complete_rows(rows)),
                partial(self.rejected[feed].replace, rejected),
            ]
        run_concurrently(self.spark, *writes)

    def summary(self) -> DataFrame:
        """Return staged and rejected row counts and the range of staged auction IDs per feed and file."""

        def read_tagged(
            tables: Mapping[Feed, Table], is_staged: bool
        ) -> list[DataFrame]:
            flag = F.lit(is_staged).alias("is_staged")
            return [
                table.read().select(
                    F.lit(feed.name).alias("feed"), "file_path", "auction_id_64", flag
                )
                for feed, table in tables.items()
            ]

        rows = union_all(
            [*read_tagged(self.staged, True), *read_tagged(self.rejected, False)]
        )
        staged_id = F.when(F.col("is_staged"), F.col("auction_id_64"))
        return rows.groupBy("feed", "file_path").agg(
            F.count_if("is_staged").alias("rows_staged"),
            F.count_if(~F.col("is_staged")).alias("rows_rejected"),
            F.min(staged_id).alias("min_auction_id"),
            F.max(staged_id).alias("max_auction_id"),
        )


class DeliveryTable:
    """An append-only table that stores each delivery with its own schema. Earlier deliveries are never rewritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._rows = AppendOnlyTable(spark, path)
        self._schemas = AppendOnlyTable(spark, f"{path}_schemas", "schema string")

    def read(self) -> DataFrame:
        """Read all deliveries with their merged schema."""
        if not (stored_schemas := self._stored_schemas()):
            raise FileNotFoundError(f"Nothing has been appended to {self._rows.path}")
        scans = (
            self.spark.read.schema(schema).parquet(*map(self._rows.folder, zip(names)))
            for schema, names in stored_schemas
        )
        return union_with_merged_schema(scans)

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append ``df`` if its schema is compatible with the other deliveries. Recording the schema commits it."""
        reduce(
            resolve,
            (schema for schema, names in self._stored_schemas() if names != [delivery]),
            df.schema,
        )
        if self._schemas.has_run(delivery):
            self._schemas.append(self._schemas.read([]), delivery)
        self._rows.append(df, delivery)
        self._schemas.append(
            values_frame(self.spark, [df.schema.json()], "schema", "string"), delivery
        )

    def _stored_schemas(self) -> list[tuple[StructType, list[str]]]:
        """Return each distinct schema with the names of the deliveries that use it."""
        by_schema = (
            self._schemas.read(placed=True)
            .groupBy("schema")
            .agg(F.sort_array(F.collect_list("run")).alias("names"))
        )
        return [
            (StructType.fromJson(json.loads(schema)), names)
            for schema, names in by_schema.orderBy("names").collect()
        ]


def get_transaction_table(spark: SparkSession, warehouse: str) -> DeliveryTable:
    """Return the staging table for transaction deliveries."""
    return DeliveryTable(spark, f"{warehouse}/staging/transactions")


def append_delivery(table: DeliveryTable, paths: Sequence[str], delivery: str) -> None:
    """Append Avro files using their embedded schemas and logical types. Idempotent per ``delivery``.

    A delivery may add or omit fields, and change types according to Avro's promotion rules. Any other schema
    change raises ``IncompatibleSchemaError`` before anything is written.
    """
    table.append(read_with_merged_schema(table.spark, paths), delivery)


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate row count, impressions, clicks and first and last event time by date and campaign."""
    totals = transactions.groupBy("transaction_dt", "campaign_id").agg(
        F.count("*").alias("row_count"),
        *sum_measure_exprs(),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return totals.fillna(0, ["impressions", "clicks"])
