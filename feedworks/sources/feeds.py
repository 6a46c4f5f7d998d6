"""Definitions of the two ad feeds, with their table-backed and Avro-backed sources."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import column_names, empty_frame
from feedworks.functions.evaluation import all_not_null
from feedworks.scratch import Scratch
from feedworks.sources.files import list_files, read_avro, source_file
from feedworks.sources.tables import EVENT_SCHEMA, LABEL_SCHEMA


@dataclass(frozen=True)
class Feed:
    """A feed's name, as used in manifests, and its schema. All columns except ``file_path`` are required."""

    name: str
    schema: str

    @property
    def required(self) -> list[str]:
        """Names of the columns that must not be null."""
        return [name for name in column_names(self.schema) if name != "file_path"]

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any required column. The Avro and Parquet readers do not enforce this."""
        return df.filter(all_not_null(self.required))

    def missing_column(self) -> Column:
        """Return the name of the first required column that is null, or null if the row is complete."""
        return F.coalesce(
            *(F.expr(f"if({name} IS NULL, '{name}', NULL)") for name in self.required)
        )


EVENTS = Feed("standard_feed", EVENT_SCHEMA)
LABELS = Feed("auction_kv_labels_feed", LABEL_SCHEMA)
FEEDS = (EVENTS, LABELS)


class FeedSource(Protocol):
    """Interface for reading a feed's data files."""

    def with_data_files(
        self, landing_df: DataFrame, listed_files_df: DataFrame
    ) -> DataFrame:
        """Return ``landing_df`` including at least the files in ``listed_files_df`` (``file_path``) that exist."""

    def read(
        self, feed: Feed, files: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Return a superset of the rows in ``files`` (``delivery_dt``, ``file_path``), with the feed's schema."""


@dataclass(frozen=True)
class TableFeeds:
    """Feed source backed by tables in which each row records its source file."""

    events: DataFrame
    labels: DataFrame

    def with_data_files(
        self, landing_df: DataFrame, listed_files_df: DataFrame
    ) -> DataFrame:
        """Return the landing table unchanged, since it already lists the data files."""
        return landing_df

    def read(
        self, feed: Feed, files: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Filter the table to one path range per run of consecutive delivery dates.

        Paths contain the date, so Parquet statistics let the scan skip data delivered on other dates.
        """
        daily_ranges = sorted(
            files.groupBy("delivery_dt")
            .agg(F.min("file_path"), F.max("file_path"))
            .collect()
        )
        path_filter = F.lit(False)
        for _, consecutive_days in groupby(
            enumerate(daily_ranges),
            lambda entry: entry[1].delivery_dt.toordinal() - entry[0],
        ):
            paths = [path for _, day in consecutive_days for path in day[1:]]
            path_filter |= F.col("file_path").between(min(paths), max(paths))
        return (self.events if feed == EVENTS else self.labels).filter(path_filter)


@dataclass(frozen=True)
class AvroFeeds:
    """Feed source backed by Avro files under the ``root`` of a landing folder."""

    spark: SparkSession
    root: str

    def with_data_files(
        self, landing_df: DataFrame, listed_files_df: DataFrame
    ) -> DataFrame:
        """Append the files found by ``files_beside`` to the landing table."""
        return landing_df.unionByName(
            self.files_beside(listed_files_df).select(
                "path", "arrived_ts", F.lit("").alias("content")
            )
        )

    def files_beside(
        self, listed_files_df: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """List the files in the parent folders of the listed files. Empty files are treated as missing.

        Manifests are untrusted input, so folders that are not plain relative paths under the root are skipped.
        """
        folders_df = listed_files_df.select(
            F.regexp_extract(
                "file_path", r"\A([^/._][^/\x00]*/)*+(?=[^/]*\z)", 0
            ).alias("folder")
        )
        safe_folders_df = (
            folders_df.dropna().select(F.rtrim("folder", F.lit("/"))).distinct()
        )
        return list_files(
            self.spark, self.root, safe_folders_df, recursive=False, scratch=scratch
        ).filter("size > 0")

    def read(
        self, feed: Feed, files: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Read only the given files, once each, and stage them as Parquet so that a load's repeated scans are cheap.

        Paths are collected to the driver because Spark needs them to plan the scan. The staged copy identifies
        each row's file by number, since writing the path takes longer than writing the rest of the row.
        """
        paths = [
            row.file_path for row in files.select("file_path").distinct().collect()
        ]
        if not paths:
            return empty_frame(self.spark, feed.schema)
        file_lookup_df = F.broadcast(
            self.spark.createDataFrame(
                pa.table({"file_no": range(len(paths)), "file_path": paths})
            )
        )
        feed_df = read_avro(
            self.spark, [f"{self.root}/{path}" for path in paths], feed.schema
        )
        numbered_df = feed_df.withColumn(
            "file_path", source_file(self.spark, self.root)
        ).join(file_lookup_df, "file_path", "left")
        staged_df = (scratch or Scratch(self.spark)).keep(numbered_df.drop("file_path"))
        return staged_df.join(file_lookup_df, "file_no").select(feed_df.columns)
