"""Air shopping: flight searches (requests) and the fares offered for them (responses)."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.fare_categories import FareCategories
from feedworks.operators.joins import broadcast_if_small
from feedworks.sources.lookups import read_lookup

MARKET_KEY = ("origin", "destination")
SEARCH_KEY = ("request_id", "shop_dt")
EXTRACT_KINDS = ("request", "response")
LAST_HOUR = 23


@dataclass(frozen=True)
class ShoppingLookups:
    """Lookup tables used by the shopping feed."""

    carrier_config: DataFrame
    carrier_markets: DataFrame
    excluded_agencies: DataFrame
    group_prefixes: DataFrame
    subgroup_prefixes: DataFrame
    fare_categories: DataFrame

    @classmethod
    def from_landing(cls, landing: DataFrame) -> ShoppingLookups:
        """Read each lookup table from its file in the landing store."""
        return cls(
            **{field.name: read_lookup(landing, field.name) for field in fields(cls)}
        )

    def categories(self) -> FareCategories:
        """Return the mapping from feature codes to branded fare categories."""
        return FareCategories(
            self.group_prefixes, self.subgroup_prefixes, self.fare_categories
        )


def shop_dt() -> Column:
    """Derive ``shop_dt`` from the row's own ``shop_dttm``."""
    return F.col("shop_dttm").cast("date").alias("shop_dt")


def is_robotic() -> Column:
    """Return true for requests flagged as automated. A null flag is treated as human."""
    return F.col("is_robotic").eqNullSafe(True)


def deduplicate_requests(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct rows of ``request_id`` and ``columns``. Rows sharing an ID are assumed to be exact duplicates."""
    return requests.select("request_id", *columns).distinct()


def drop_excluded_agencies(
    requests: DataFrame, excluded_agencies: DataFrame
) -> DataFrame:
    """Drop requests from excluded agencies. Requests with a null agency are kept."""
    return requests.join(
        broadcast_if_small(excluded_agencies), "agency_cd", "left_anti"
    )


def filter_priced_offers(responses: DataFrame) -> DataFrame:
    """Return offers with a non-null carrier and a positive fare."""
    return responses.filter(F.col("carrier_cd").isNotNull() & (F.col("fare") > 0))


def check_day_readiness(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count rows per day. A day ``is_ready`` once it has at least one request and its last hour has a response."""
    combined = responses.select(
        shop_dt(), F.hour("shop_dttm").alias("hour")
    ).unionByName(requests.select(shop_dt()), allowMissingColumns=True)
    request_count = F.count_if(F.isnull("hour"))
    hour_bitmask = F.zeroifnull(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour")))
    )
    return combined.groupBy("shop_dt").agg(
        request_count.alias("request_rows"),
        F.count("hour").alias("response_rows"),
        F.bit_count(hour_bitmask).alias("response_hours"),
        ((request_count > 0) & (F.getbit(hour_bitmask, F.lit(LAST_HOUR)) == 1)).alias(
            "is_ready"
        ),
    )


def get_active_subscribers(carrier_config: DataFrame, days: Column) -> DataFrame:
    """Return the carriers subscribed to each extract ``kind`` on each date in the ``days`` array."""
    enabled_kinds = F.array(
        *(F.when(F.col(f"{kind}_extract_ind"), kind) for kind in EXTRACT_KINDS)
    )
    active_days = F.filter(
        "days",
        lambda day: day.between(F.col("send_data_start_dt"), F.col("send_data_end_dt")),
    )
    return (
        carrier_config.withColumn("days", days)
        .withColumn("kind", F.explode(enabled_kinds))
        .select(F.explode(active_days).alias("shop_dt"), "kind", "carrier_cd")
        .dropna()
        .distinct()
    )


def build_request_feed(requests: DataFrame, lookups: ShoppingLookups) -> DataFrame:
    """Count daily searches in each carrier's markets, including robotic searches only for carriers that opt in.

    Counts are pre-aggregated by market, both with and without robotic traffic, so that the subscription join
    does not fan out every request in a popular market.
    """
    eligible_requests = drop_excluded_agencies(requests, lookups.excluded_agencies)
    agency_counts = (
        deduplicate_requests(
            eligible_requests, shop_dt(), *MARKET_KEY, "agency_cd", "is_robotic"
        )
        .groupBy("shop_dt", *MARKET_KEY, "agency_cd")
        .agg(
            F.count_if(~is_robotic()).alias("human"),
            F.count_if(is_robotic()).alias("robotic"),
        )
    )
    market_counts = agency_counts.groupBy("shop_dt", *MARKET_KEY).agg(
        F.sum("human").alias("human"),
        F.sum("robotic").alias("robotic"),
        F.count("agency_cd").alias("all_agencies"),
        F.count(F.when(F.col("human") > 0, F.col("agency_cd"))).alias("human_agencies"),
    )
    preferences = lookups.carrier_config.groupBy("carrier_cd").agg(
        F.bool_or("included_robotic_flag").alias("wants_robotic")
    )
    subscriptions = (
        lookups.carrier_markets.dropna()
        .distinct()
        .join(preferences, "carrier_cd", "left")
    )
    robotic_count = F.when(F.col("wants_robotic"), F.col("robotic")).otherwise(0)
    carrier_counts = market_counts.join(subscriptions, list(MARKET_KEY)).select(
        "shop_dt",
        "carrier_cd",
        *MARKET_KEY,
        (F.col("human") + robotic_count).alias("requests"),
        robotic_count.alias("robotic_requests"),
        F.when(F.col("wants_robotic"), F.col("all_agencies"))
        .otherwise(F.col("human_agencies"))
        .alias("agencies"),
    )
    return carrier_counts.filter(F.col("requests") > 0)


def aggregate_carrier_fares(responses: DataFrame) -> DataFrame:
    """Compute the number of priced ``offers`` and the ``lowest_fare`` per request, date and carrier."""
    return (
        filter_priced_offers(responses)
        .groupBy("request_id", shop_dt(), "carrier_cd")
        .agg(F.count("*").alias("offers"), F.min("fare").alias("lowest_fare"))
    )


def with_fare_index(carrier_fares: DataFrame) -> DataFrame:
    """Add each search's lowest fare, and each carrier's fare index and rank within the search.

    Expects one row per carrier in each window partition, as produced by ``aggregate_carrier_fares``.
    """
    fare_window = Window.partitionBy(*SEARCH_KEY).orderBy("lowest_fare")
    request_lowest_fare = F.min("lowest_fare").over(fare_window)
    return carrier_fares.withColumns(
        {
            "request_lowest_fare": request_lowest_fare,
            "fare_index": F.col("lowest_fare").cast("double")
            / request_lowest_fare.cast("double"),
            "fare_rank": F.rank().over(fare_window),
        }
    )


def aggregate_branded_fares(
    responses: DataFrame, lookups: ShoppingLookups
) -> DataFrame:
    """Count distinct and unmapped feature codes and merge their categories, per request, date and carrier."""
    categories = lookups.categories()
    feature_codes = filter_priced_offers(responses).select(
        "request_id",
        shop_dt(),
        "carrier_cd",
        F.explode_outer("feature_codes").alias("code"),
    )
    return (
        categories.attach(feature_codes.distinct())
        .groupBy(*SEARCH_KEY, "carrier_cd")
        .agg(
            F.count("code").cast("int").alias("feature_count"),
            (F.count("code") - F.count("sets")).cast("int").alias("unmapped_count"),
            categories.merged_text.alias("category_sets"),
        )
    )


def build_response_feed(
    requests: DataFrame, responses: DataFrame, lookups: ShoppingLookups
) -> DataFrame:
    """Join each search to every carrier's same-day lowest fare, fare index and branded categories.

    Fares and categories are computed in a single scan of ``responses``, which is by far the largest table.
    """
    categories = lookups.categories()
    exploded_offers = filter_priced_offers(responses).select(
        "request_id",
        shop_dt(),
        "carrier_cd",
        "fare",
        F.posexplode_outer("feature_codes").alias("code_no", "code"),
    )
    carrier_fares = (
        categories.attach(exploded_offers)
        .groupBy(*SEARCH_KEY, "carrier_cd")
        .agg(
            F.count_if(F.zeroifnull("code_no") == 0).alias("offers"),
            F.min("fare").alias("lowest_fare"),
            categories.merged_text.alias("category_sets"),
        )
    )
    request_columns = ("shop_dttm", "agency_cd", *MARKET_KEY, "is_robotic")
    searches = deduplicate_requests(
        drop_excluded_agencies(requests, lookups.excluded_agencies),
        shop_dt(),
        *request_columns,
    )
    matched = with_fare_index(carrier_fares).join(searches, list(SEARCH_KEY))
    return matched.select(
        "request_id",
        "carrier_cd",
        "shop_dt",
        *request_columns,
        "offers",
        "lowest_fare",
        "fare_index",
        "category_sets",
    )


def build_match_audit(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count searches with no offers, and offers matched or dropped by the same-day join, per day."""
    searches = deduplicate_requests(requests, shop_dt().alias("request_dt"))
    offer_counts = responses.groupBy("request_id", shop_dt().alias("offer_dt")).agg(
        F.count("*").alias("offers")
    )
    first_offer_dt = F.min("offer_dt").over(Window.partitionBy("request_id"))
    joined = searches.join(
        offer_counts.withColumn("first_offer_dt", first_offer_dt), "request_id", "full"
    )

    def build_outcome_struct(
        date_column: str, outcome: Column, count: Column
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("shop_dt"),
            outcome.alias("outcome"),
            count.cast("bigint").alias("amount"),
        )

    # A request with offers on multiple dates has multiple rows here, so count only the row with its first offer date.
    request_outcome = F.when(F.isnull("offer_dt"), "unanswered").when(
        F.col("offer_dt") == F.col("first_offer_dt"), "answered"
    )
    offer_outcome = (
        F.when(F.isnull("request_dt"), "orphan")
        .when(F.col("request_dt") == F.col("offer_dt"), "matched")
        .otherwise("other_day")
    )
    outcome_counts = F.array(
        build_outcome_struct("request_dt", request_outcome, F.lit(1)),
        build_outcome_struct("offer_dt", offer_outcome, F.col("offers")),
    )

    def sum_outcomes(*outcomes: str) -> Column:
        return F.sum(
            F.when(F.col("outcome").isin(*outcomes), F.col("amount")).otherwise(0)
        )

    return (
        joined.select(F.inline(outcome_counts))
        .dropna(subset="shop_dt")
        .groupBy("shop_dt")
        .agg(
            sum_outcomes("answered", "unanswered").alias("requests"),
            sum_outcomes("unanswered").alias("unanswered_requests"),
            sum_outcomes("matched", "other_day", "orphan").alias("offers"),
            sum_outcomes("matched").alias("matched_offers"),
            sum_outcomes("other_day").alias("other_day_offers"),
            sum_outcomes("orphan").alias("orphan_offers"),
        )
    )


def compute_market_positions(response_feed: DataFrame) -> DataFrame:
    """Compute how often each carrier is offered and is cheapest, per day and market, from ``response_feed``."""
    fare_window = Window.partitionBy(*SEARCH_KEY).orderBy("lowest_fare")
    ranked = response_feed.dropna(subset=list(MARKET_KEY)).filter(~is_robotic())
    ranked = ranked.withColumns(
        {"rank": F.rank().over(fare_window), "row_no": F.row_number().over(fare_window)}
    )
    carrier_stats = ranked.groupBy("shop_dt", *MARKET_KEY, "carrier_cd").agg(
        F.count("*").alias("requests_offered"),
        F.count_if(F.col("rank") == 1).alias("requests_cheapest"),
        F.count_if(F.col("row_no") == 1).alias("first_rows"),
        F.avg("fare_index").alias("mean_fare_index"),
        F.min("lowest_fare").alias("lowest_fare"),
    )
    # Each request has exactly one row with row_no 1, so the sum is the market's distinct request count.
    market_request_count = F.sum("first_rows").over(
        Window.partitionBy("shop_dt", *MARKET_KEY)
    )
    return carrier_stats.select(
        "shop_dt",
        *MARKET_KEY,
        "carrier_cd",
        "requests_offered",
        "requests_cheapest",
        (F.col("requests_offered") / market_request_count).alias("presence_share"),
        "mean_fare_index",
        "lowest_fare",
    )
