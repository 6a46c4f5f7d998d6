"""Analytical reports built from the ad fact table, raw feeds, searches and opt-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.times import epoch_date
from feedworks.operators.facts import CITY_COLUMNS, pivot_labels, sum_measure_exprs
from feedworks.operators.joins import (
    hybrid_broadcast_join,
    build_hot_key_predicate,
    salted_join,
    splittable,
)
from feedworks.operators.optin import VENDOR_KEY
from feedworks.operators.shopping import (
    MARKET_KEY,
    deduplicate_requests,
    is_robotic,
    filter_priced_offers,
    shop_dt,
)

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_FARE_QUANTILES = {"fare_p10": 0.1, "fare_p50": 0.5, "fare_p90": 0.9}
# A wide range contains at most a million narrow ranges, and a narrow range at most a million distinct fares.
_FARE_RANGES = {"wide_range": "fare div 10000000000", "narrow_range": "fare div 10000"}


def compute_delivery_trend(fact: DataFrame) -> DataFrame:
    """Compute daily delivery per campaign, with prior-day, prior-week and cumulative impressions."""
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("transaction_dt")
    )

    def sum_impressions(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("impressions").over(
                campaign_window.rangeBetween(start_offset, end_offset)
            )
        )

    daily_totals = fact.groupBy("transaction_dt", "campaign_id").agg(
        *sum_measure_exprs()
    )
    return daily_totals.withColumns(
        {
            "click_rate": F.try_divide("clicks", "impressions"),
            "impressions_day_before": sum_impressions(-1, -1),
            "impressions_week_before": sum_impressions(-7, -7),
            "impressions_to_date": sum_impressions(
                Window.unboundedPreceding, Window.currentRow
            ),
        }
    )


def summarize_agency_activity(
    fact: DataFrame,
    requests: DataFrame,
    vendor_list: DataFrame,
    agency_directory: DataFrame,
) -> DataFrame:
    """Summarize ad impressions, flight searches and opted-in vendors per agency, aggregating before joining."""
    ads = fact.groupBy(F.col("pcc").alias("agency_cd")).agg(*sum_measure_exprs())
    searches = (
        deduplicate_requests(requests, "agency_cd", "is_robotic")
        .groupBy("agency_cd")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_robotic()).alias("robotic_requests"),
        )
    )
    vendors_by_agency = (
        vendor_list.select("agency_cd", *VENDOR_KEY).distinct().groupBy("agency_cd")
    )
    return (
        agency_directory.select("agency_cd", "agency_name", "country_cd")
        .join(ads, "agency_cd", "full")
        .join(searches, "agency_cd", "full")
        .join(
            vendors_by_agency.agg(F.count("*").alias("vendor_count")),
            "agency_cd",
            "left",
        )
        .dropna(subset="agency_cd")
        .fillna(0)
    )


def summarize_route_demand(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize non-robotic searches and ad delivery per day and route."""
    group_columns = ("activity_dt", *MARKET_KEY)
    ads = fact.select("transaction_dt", *CITY_COLUMNS, "impressions", "clicks").toDF(
        *group_columns, "impressions", "clicks"
    )
    city_exprs = (F.upper(name).alias(name) for name in MARKET_KEY)
    searches = deduplicate_requests(
        requests.filter(~is_robotic()), shop_dt().alias("activity_dt"), *city_exprs
    )
    return (
        ads.unionByName(searches, allowMissingColumns=True)
        .dropna(subset=list(MARKET_KEY))
        .groupBy(*group_columns)
        .agg(F.count("request_id").alias("requests"), *sum_measure_exprs())
        .fillna(0)
        .withColumn("impressions_per_request", F.try_divide("impressions", "requests"))
    )


def estimate_campaign_reach(
    events: DataFrame, labels: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate the distinct ``auctions`` and ``agencies`` that each campaign reached in rolling windows.

    A HyperLogLog sketch is built per campaign and day. The sketches, rather than the raw events, are then
    replicated to every window that includes their day and merged.
    """
    impressions = events.filter(
        (F.col("is_imp") == 1) & F.col("line_item_id").isNotNull()
    ).select(
        F.col("line_item_id").alias("campaign_id"),
        "auction_id_64",
        epoch_date(F.col("date_time")).alias("day"),
    )
    # Hash the agency codes because sketches skip empty strings, and an empty code must still be counted.
    agencies = (
        pivot_labels(labels.filter(F.col("key") == "pcc"))
        .dropna(subset="pcc")
        .select(
            "auction_id_64",
            F.col("label_dt").alias("day"),
            F.xxhash64(F.upper("pcc")).alias("agency"),
        )
    )
    daily_sketches = (
        salted_join(
            impressions.distinct(),
            agencies,
            ["auction_id_64", "day"],
            build_hot_key_predicate(events, "auction_id_64"),
        )
        .groupBy("campaign_id", "day")
        .agg(
            F.hll_sketch_agg("auction_id_64", _SKETCH_BITS).alias("auctions"),
            F.hll_sketch_agg("agency", _SKETCH_BITS).alias("agencies"),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("auctions", "agencies")
    )
    return (
        daily_sketches.withColumn(
            "transaction_dt",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("campaign_id", "transaction_dt")
        .agg(*estimates, F.max("day").alias("last_active"))
        .filter(F.col("last_active") == F.col("transaction_dt"))
        .drop("last_active")
    )


def find_frequent_values(labels: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return exact counts of the upper-cased values that make up at least ``min_percent`` of their label key's rows."""
    non_null_labels = labels.dropna(subset="value").select(
        F.col("key").alias("label_key"), "value"
    )
    counts = non_null_labels.groupBy(
        "label_key", F.upper("value").alias("label_value")
    ).agg(F.count("*").alias("value_rows"))
    totals = counts.groupBy("label_key").agg(F.sum("value_rows").alias("key_rows"))
    is_frequent = F.col("value_rows") * 100 >= F.col("key_rows") * min_percent
    return counts.join(splittable(totals), "label_key").filter(is_frequent)


def compute_fare_quantiles(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute exact p10, p50 and p90 fares per market and carrier, for any ``decimal(18,2)`` fare.

    Offers are counted per distinct fare and ranked within fare ranges, so no task sorts more than a
    million rows per market, regardless of how many offers the market has.
    """
    markets = deduplicate_requests(
        requests.dropna(subset=list(MARKET_KEY)), *MARKET_KEY
    )
    offers = hybrid_broadcast_join(
        filter_priced_offers(responses),
        markets,
        "request_id",
        build_hot_key_predicate(responses, "request_id"),
    )
    group_columns = [*MARKET_KEY, "carrier_cd"]
    range_exprs = {
        name: F.zeroifnull(F.expr(sql)) for name, sql in _FARE_RANGES.items()
    }
    fares = _with_cumulative_counts(
        offers.groupBy(*group_columns, "fare").count().withColumns(range_exprs),
        group_columns,
        [*range_exprs, "fare"],
    )
    cumulative_share = (F.col("cheaper") + F.col("count")) / F.col("offers")
    quantiles = (
        F.min(F.when(cumulative_share >= p, F.col("fare"))).alias(name)
        for name, p in _FARE_QUANTILES.items()
    )
    return fares.groupBy(*group_columns, "offers").agg(*quantiles)


def _with_cumulative_counts(
    counts: DataFrame, group_columns: list[str], levels: list[str]
) -> DataFrame:
    """Add the group total (``offers``) and the exclusive running count (``cheaper``), recursing over ``levels``."""
    *range_columns, order_column = levels
    range_window = Window.partitionBy(*group_columns, *range_columns)
    running_counts = counts.withColumn(
        "cheaper",
        F.sum("count").over(range_window.orderBy(order_column)) - F.col("count"),
    )
    if not range_columns:
        return running_counts.withColumn("offers", F.sum("count").over(range_window))
    range_totals = _with_cumulative_counts(
        counts.groupBy(*group_columns, *range_columns).agg(
            F.sum("count").alias("count")
        ),
        group_columns,
        range_columns,
    )
    range_offsets = range_totals.select(
        *group_columns, *range_columns, "offers", F.col("cheaper").alias("before")
    )
    return (
        running_counts.join(range_offsets, [*group_columns, *range_columns])
        .withColumn("cheaper", F.expr("before + cheaper"))
        .drop("before")
    )
