"""Streaming job that matches searches with offers, regardless of arrival order."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.frames import column_names
from feedworks.operators import shopping
from feedworks.operators.shopping import MARKET_KEY, SEARCH_KEY
from feedworks.scratch import Scratch
from feedworks.sinks.tables import Table
from feedworks.streaming import runner

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCH_SCHEMA = """
    request_id bigint, carrier_cd string, shop_dt date, origin string, destination string, offers bigint,
    lowest_fare decimal(18,2)"""
# Rows with a null carrier_cd are requests.
_INPUT_SCHEMA = """
    request_id bigint, shop_dt date, origin string, destination string, carrier_cd string, offers bigint,
    fare decimal(18,2)"""
_INPUT_COLUMNS = list(column_names(_INPUT_SCHEMA))


class ContinuousMatches(runner.StreamJob):
    """Maintains the offer count and lowest fare per search and carrier.

    With no watermark, a stream-stream join would retain every offer indefinitely. Instead, a streaming
    aggregation holds each search's market and per-carrier subtotals, and a batch looks up only its own searches.
    Offers are pre-aggregated map-side, so a search with many offers does not become a hot key.

    A search's matches are stored in the partition of the batch that first matched it. Each batch therefore adds a
    partition for newly matched searches, and rewrites an existing one only if a search in it receives more offers.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(
            spark,
            f"{root}/matches",
            _MATCH_SCHEMA,
            {"shop_dt": "shop_dt", "matched_at": "0L"},
        )
        super().__init__(spark, root)

    def start(
        self, requests_df: DataFrame, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the request and response streams."""
        search_cols = "request_id", shopping.shop_dt()
        offer_cols = (
            "carrier_cd",
            F.expr("1L AS offers"),
            F.col("fare").cast("decimal(18,2)"),
        )
        offers_df = shopping.filter_priced_offers(responses_df).select(
            *search_cols, *offer_cols
        )
        combined_df = requests_df.select(*search_cols, *MARKET_KEY).unionByName(
            offers_df, allowMissingColumns=True
        )
        changed_df = _changed_searches(
            combined_df.mapInArrow(_sum_offers, _INPUT_SCHEMA)
        )
        with runner.state_on_disk(changed_df.sparkSession):
            return runner.start(
                changed_df, self.apply_batch, self.root, mode="update", every=every
            )

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        search_cols = *SEARCH_KEY, *MARKET_KEY, "matched_at"
        by_carrier = rows.select(*search_cols, F.inline("subtotals")).groupBy(
            *search_cols, "carrier_cd"
        )
        return scratch.keep(
            by_carrier.agg(
                F.sum("offers").alias("offers"), F.min("fare").alias("lowest_fare")
            )
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.table.upserted(rows, [*SEARCH_KEY, "carrier_cd"]).write()


def _sum_offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    *key_cols, offers_col, fare_col = _INPUT_COLUMNS
    for batch in batches:
        subtotals = (
            pa.table(batch)
            .group_by(key_cols, use_threads=False)
            .aggregate([(offers_col, "sum"), (fare_col, "min")])
        )
        yield from subtotals.select(
            [*key_cols, f"{offers_col}_sum", f"{fare_col}_min"]
        ).rename_columns(_INPUT_COLUMNS).to_batches()


def _changed_searches(df: DataFrame) -> DataFrame:
    """Return newly matched searches and matched searches with new offers, each with all its ``subtotals``."""
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    batch_time_ms = F.unix_millis(F.current_timestamp())
    is_request = F.isnull("carrier_cd")
    by_search = df.withColumn("seen_at", batch_time_ms).groupBy(*SEARCH_KEY)
    searches_df = by_search.agg(
        F.first(F.when(is_request, F.struct(*MARKET_KEY)), ignorenulls=True).alias(
            "market"
        ),
        F.min(F.when(is_request, F.col("seen_at"))).alias("requested_at"),
        F.min(F.when(~is_request, F.col("seen_at"))).alias("first_offer_at"),
        F.max(F.when(~is_request, F.col("seen_at"))).alias("last_offer_at"),
        F.collect_list(
            F.when(~is_request, F.struct("carrier_cd", "offers", "fare"))
        ).alias("subtotals"),
    )
    is_matched = F.isnotnull("requested_at") & F.isnotnull("first_offer_at")
    changed_df = searches_df.filter(
        is_matched & (F.greatest("requested_at", "last_offer_at") >= batch_time_ms)
    )
    matched_at = F.greatest("requested_at", "first_offer_at").alias("matched_at")
    return changed_df.select(*SEARCH_KEY, "market.*", matched_at, "subtotals")
