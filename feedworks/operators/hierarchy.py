"""Roll up measures along the dimension hierarchy, and find periods in which a row has no valid parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.dimensions import (
    ADVERTISER,
    CAMPAIGN,
    DIMENSIONS,
    INSERTION_ORDER,
    ROW_KEY,
)
from feedworks.operators.facts import sum_measure_exprs
from feedworks.operators.history import VALIDITY_COLUMNS
from feedworks.operators.joins import splittable

# Each entry is (child dimension, foreign key field, parent dimension).
PARENT_LINKS = (
    ("campaign", "insertion_order_cd", "insertion_order"),
    ("insertion_order", "owning_advertiser_cd", "advertiser"),
    ("advertiser", "category_cd", "categories"),
    ("creative", "campaign_cd", "campaign"),
    ("creative", "site_cd", "site"),
    ("campaign_targeting", "campaign_cd", "campaign"),
    ("campaign_targeting", "targeting_variable_cd", "searchterm_targeting_vars"),
)
ROLLUP_DIMENSIONS = (CAMPAIGN, INSERTION_ORDER, ADVERTISER)
# Maps each rollup level below the grand total to the grouping column it adds.
_LEVELS = {
    "source": "source_cd",
    "category": "category_cd",
    "advertiser": "advertiser_cd",
    "order": "insertion_order_cd",
}
_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}
_PARENT_KEY = ["source_cd", "parent_dimension", "parent_cd"]


def resolve_campaign_hierarchy(current: DataFrame) -> DataFrame:
    """Resolve each campaign's source, order, advertiser and category from keyed rows (one per business key).

    If sources share a campaign id, the lowest source is used. Codes are null from the first missing parent upward.
    """
    campaigns, orders, advertisers = (
        dimension.to_named(current) for dimension in ROLLUP_DIMENSIONS
    )
    deduplicated = campaigns.groupBy("campaign_id").agg(
        F.min(F.struct("source_cd", "insertion_order_cd")).alias("own")
    )
    order_advertisers = orders.selectExpr(
        "source_cd", "insertion_order_cd", "owning_advertiser_cd AS advertiser_cd"
    )
    return (
        deduplicated.select("campaign_id", "own.*")
        .join(order_advertisers, ["source_cd", "insertion_order_cd"], "left")
        .join(advertisers, ["source_cd", "advertiser_cd"], "left")
        .select("campaign_id", *_LEVELS.values())
    )


def build_delivery_rollup(fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Roll up the fact table by order, advertiser, category, source and grand total. Rows count once per ``level``.

    The fact table is pre-aggregated by campaign and agency, the finest grain that the distinct counts need.
    """
    aggregated = fact.groupBy("campaign_id", "pcc").agg(*sum_measure_exprs())
    enriched = aggregated.withColumn(
        "campaign_id", F.col("campaign_id").cast("string")
    ).join(hierarchy, "campaign_id", "left")
    level = F.lit(["total", *_LEVELS])[len(_LEVELS) - F.bit_count(F.grouping_id())]
    distinct_counts = (
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("pcc").alias("agencies"),
    )
    totals = enriched.rollup(*_LEVELS.values()).agg(
        level.alias("level"), *sum_measure_exprs(), *distinct_counts
    )
    click_rate = F.try_divide("clicks", "impressions").alias("click_rate")
    return totals.select("level", *totals.drop("level").columns, click_rate)


def find_orphan_periods(versions: DataFrame) -> DataFrame:
    """Return one row per version, foreign key and contiguous period in which the version is valid but no parent is.

    Parent versions are first reduced to the validity gaps for each code. The number of gaps is bounded by the
    number of snapshots, regardless of how many parents share the code.
    """
    parent_refs = (
        F.when(
            F.col("dimension") == child,
            F.struct(F.lit(parent), _DIMENSIONS_BY_NAME[child].field(foreign_key)),
        )
        for child, foreign_key, parent in PARENT_LINKS
    )
    children = versions.select(
        *ROW_KEY,
        *VALIDITY_COLUMNS,
        F.inline(F.array(*parent_refs)).alias(*_PARENT_KEY[1:]),
    )
    # Null bounds (an open-ended gap, or a code with no parent) fall back to the version's own validity timestamps.
    periods = children.filter("parent_cd IS NOT NULL").join(
        splittable(_find_parent_gaps(versions)), _PARENT_KEY, "left"
    )
    return periods.select(
        *ROW_KEY,
        "effective_ts",
        *_PARENT_KEY[1:],
        F.greatest("effective_ts", "gap_from").alias("orphan_from"),
        F.least("discontinue_ts", "gap_to").alias("orphan_to"),
    ).filter("orphan_from < orphan_to")


def _parent_code() -> Column:
    return F.when(
        F.col("dimension") == CAMPAIGN.name, CAMPAIGN.field("campaign_cd")
    ).otherwise(F.col("business_key"))


def _find_parent_gaps(versions: DataFrame) -> DataFrame:
    """Find the gaps before, between and after each parent code's versions. The first and last are open-ended."""
    parents = versions.filter(
        F.col("dimension").isin([parent for _, _, parent in PARENT_LINKS])
    )
    intervals = parents.groupBy(
        "source_cd", "dimension", _parent_code(), "effective_ts"
    ).agg(F.max("discontinue_ts"))
    window = Window.partitionBy(*_PARENT_KEY).orderBy("start")
    coverage = intervals.toDF(*_PARENT_KEY, "start", "end").withColumns(
        {
            "place": F.row_number().over(window),
            "until": F.max("end").over(window),
            "next": F.lead("start").over(window),
        }
    )
    leading_gap = "if(place = 1, struct(NULL AS gap_from, start AS gap_to), NULL)"
    following_gap = "if(next IS NULL OR until < next, struct(until AS gap_from, next AS gap_to), NULL)"
    return coverage.selectExpr(
        *_PARENT_KEY, f"inline(array_compact(array({leading_gap}, {following_gap})))"
    )
