"""Queries on flight searches and the fares offered for them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import shopping
from feedworks.operators.ordering import distinct_dates_array
from feedworks.operators.profiling import profile_columns
from feedworks.plans.priming import onboard_shopping
from feedworks.plans.shopping_feed import ShoppingStore, publish_days
from feedworks.queries import RUN_DATE
from feedworks.scratch import new_warehouse
from feedworks.sources.tables import read_table


def read_shopping_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the shopping request and response tables."""
    return read_table(spark, folder, "shop_requests"), read_table(
        spark, folder, "shop_responses"
    )


def _lookups(spark: SparkSession, folder: str) -> shopping.ShoppingLookups:
    return shopping.ShoppingLookups.from_landing(
        read_table(spark, folder, "landing_files")
    )


def shopping_feed(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the feeds and extracts for every ready day. Return one row per extract, with its totals."""
    store = ShoppingStore(spark, new_warehouse(spark))
    publish_days(
        *read_shopping_tables(spark, folder), _lookups(spark, folder), store, run_date
    )
    return store.extract_log.read()


def shopping_onboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven shopping lookup tables and profile their columns."""
    return profile_columns(
        spark,
        onboard_shopping(
            read_table(spark, folder, "landing_files"), new_warehouse(spark)
        ),
    )


def shopping_ready_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shopping day's row counts and whether it is complete enough to publish."""
    return shopping.check_day_readiness(*read_shopping_tables(spark, folder))


def active_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscribed carriers and their extract types for each day with searches."""
    shop_dates = distinct_dates_array(
        read_table(spark, folder, "shop_requests").select(shopping.shop_dt()), "shop_dt"
    )
    return shopping.get_active_subscribers(
        _lookups(spark, folder).carrier_config, shop_dates
    )


def shopping_request_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily searches in each carrier's markets, filtering out excluded agencies and unwanted bot traffic."""
    return shopping.build_request_feed(
        read_table(spark, folder, "shop_requests"), _lookups(spark, folder)
    )


def fare_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each carrier's lowest fare with the lowest fare across all carriers for the same search."""
    return shopping.with_fare_index(
        shopping.aggregate_carrier_fares(read_table(spark, folder, "shop_responses"))
    )


def branded_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Map the feature codes in each carrier's offers to branded fare categories."""
    return shopping.aggregate_branded_fares(
        read_table(spark, folder, "shop_responses"), _lookups(spark, folder)
    )


def shopping_response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Join each search to every carrier's same-day fare, fare index and branded categories."""
    return shopping.build_response_feed(
        *read_shopping_tables(spark, folder), _lookups(spark, folder)
    )


def shopping_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per day, the searches without offers and the offers dropped by the same-day join."""
    return shopping.build_match_audit(*read_shopping_tables(spark, folder))


def market_carrier_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's offer frequency, lowest-fare frequency and mean fare index by day and market."""
    return shopping.compute_market_positions(shopping_response_feed(spark, folder))
