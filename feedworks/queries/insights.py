"""Analytics queries: trends, cross-source reports, estimates and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators import (
    attribution,
    facts,
    hierarchy,
    insights,
    intervals,
    models,
    snapshots,
)
from feedworks.queries.deliveries import manifest_data_files
from feedworks.queries.events import due_auctions
from feedworks.queries.optin import last_action_wins
from feedworks.queries.reseller import agency_directory
from feedworks.queries.shopping import read_shopping_tables
from feedworks.scratch import Scratch
from feedworks.sources.tables import read_staged, read_table

# First scoring date. Models are trained on earlier dates.
SCORE_FROM = date(2024, 3, 11)


def campaign_asof_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily delivery by each campaign's insertion order as of event time."""
    scratch = Scratch(spark)
    data_files = scratch.keep(manifest_data_files(spark, folder))
    events = facts.filter_manifest_events(
        read_table(spark, folder, "ad_events"), data_files
    )
    delivery_by_second = scratch.keep(intervals.aggregate_delivery_by_second(events))
    return intervals.aggregate_delivery_by_order(
        delivery_by_second, read_table(spark, folder, "campaign_history")
    )


def advertiser_delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up delivery to insertion order, advertiser, category, source and grand total using current dimensions."""
    scratch = Scratch(spark)
    members = read_staged(spark, folder, "snapshot")
    # A source's open versions match its latest accepted snapshot, so there is no need to build history.
    latest_snapshots = scratch.keep(
        snapshots.get_accepted_snapshots(snapshots.validate_bundles(members)).filter(
            "next_stamp IS NULL"
        )
    )
    current_dimensions = scratch.keep(
        snapshots.snapshot_rows(members, latest_snapshots, hierarchy.ROLLUP_DIMENSIONS)
    )
    return hierarchy.build_delivery_rollup(
        due_auctions(spark, folder),
        hierarchy.resolve_campaign_hierarchy(current_dimensions),
    )


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count first, repeat and orphan clicks per campaign and day, with the mean impression-to-first-click delay."""
    data_files = Scratch(spark).keep(manifest_data_files(spark, folder))
    return attribution.attribute_clicks(
        facts.filter_manifest_events(read_table(spark, folder, "ad_events"), data_files)
    )


def campaign_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's daily delivery day over day and week over week."""
    return insights.compute_delivery_trend(due_auctions(spark, folder))


def agency_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ad impressions, flight searches and opted-in vendors per agency."""
    return insights.summarize_agency_activity(
        due_auctions(spark, folder),
        read_table(spark, folder, "shop_requests"),
        last_action_wins(spark, folder),
        agency_directory(spark, folder),
    )


def route_demand_and_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily search demand with ad impressions per route."""
    return insights.summarize_route_demand(
        due_auctions(spark, folder), read_table(spark, folder, "shop_requests")
    )


def campaign_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct auction and agency counts per campaign over a rolling 7-day window."""
    events, labels = (
        read_table(spark, folder, name) for name in ("ad_events", "auction_labels")
    )
    reach = insights.estimate_campaign_reach(events, labels, window_days=7)
    return reach.withColumnsRenamed(
        {"auctions": "auctions_7d", "agencies": "agencies_7d"}
    )


def frequent_label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that account for at least 1% of the rows for their label key."""
    frequent_values = insights.find_frequent_values(
        read_table(spark, folder, "auction_labels")
    )
    return frequent_values.withColumnRenamed("value_rows", "estimated_rows")


def market_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lower, median and upper fare quantiles per carrier and market."""
    return insights.compute_fare_quantiles(*read_shopping_tables(spark, folder))


def click_model(
    spark: SparkSession, folder: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict click probabilities for impressions on or after ``score_from``, training on earlier dates."""
    events, placements = (
        read_table(spark, folder, name) for name in ("ad_events", "placements")
    )
    return models.predict_click_probabilities(
        events, placements, score_from, Scratch(spark)
    )


def robotic_request_model(
    spark: SparkSession, folder: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the probability that each new or unlabeled search is automated, training on earlier labeled searches."""
    return models.predict_robotic_probabilities(
        read_table(spark, folder, "shop_requests"), score_from, Scratch(spark)
    )
