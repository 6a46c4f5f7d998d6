"""Data quality checks for the ad feeds and the fact table built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.parsing import is_compact_date
from feedworks.functions.times import epoch_date
from feedworks.operators.facts import (
    CITY_COLUMNS,
    TRAVEL_DATE_KEY,
    UNMAPPED_ACTION,
    is_delivery_date_mismatch,
)
from feedworks.operators.joins import broadcast_if_small
from feedworks.sources.feeds import EVENTS, LABELS

CITY_CODE_LENGTH = 3

# Reason codes for invalid feed rows.
INCOMPLETE = "incomplete"
DELIVERY_DATE_MISMATCH = "held_back"
UNKNOWN_TAG = "unknown_tag"
BAD_TRAVEL_DATE = "bad_travel_date"

_EVENT_OUTCOMES = (
    "not_selected",
    INCOMPLETE,
    DELIVERY_DATE_MISMATCH,
    UNKNOWN_TAG,
    "counted",
)


def _with_placement_id(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Add ``placement_id`` (null for unknown tags). Placements are deduplicated to avoid join fan-out."""
    placement_ids = placements.select("placement_id").distinct()
    return events.join(placement_ids, F.col("tag_id") == F.col("placement_id"), "left")


def _event_rejection_reason(is_date_mismatch: Column) -> Column:
    return (
        F.when(EVENTS.missing_column().isNotNull(), INCOMPLETE)
        .when(is_date_mismatch, DELIVERY_DATE_MISMATCH)
        .when(F.isnull("placement_id"), UNKNOWN_TAG)
    )


def find_invalid_events(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Return delivered events excluded from the fact table, with the reason (``fault``) and any ``missing_column``."""
    validated = _with_placement_id(events, placements).select(
        *events.columns,
        _event_rejection_reason(is_delivery_date_mismatch()).alias("fault"),
        EVENTS.missing_column().alias("missing_column"),
    )
    return validated.filter(F.col("fault").isNotNull())


def find_invalid_labels(labels: DataFrame) -> DataFrame:
    """Return labels with a missing required value or an invalid travel date, flagged as in ``find_invalid_events``."""
    is_invalid_date = (F.col("key") == TRAVEL_DATE_KEY) & ~is_compact_date(
        F.col("value")
    )
    failure_reason = F.when(LABELS.missing_column().isNotNull(), INCOMPLETE).when(
        is_invalid_date, BAD_TRAVEL_DATE
    )
    validated = labels.withColumns(
        {"fault": failure_reason, "missing_column": LABELS.missing_column()}
    )
    return validated.filter(F.col("fault").isNotNull())


def find_unknown_placements(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Return tags with no matching placement, and the traffic excluded from the fact table for each."""
    tag_traffic = (
        events.filter(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.sum(F.coalesce("is_imp", F.lit(0))).alias("impressions"),
            epoch_date(F.min("date_time")).alias("first_dt"),
            epoch_date(F.max("date_time")).alias("last_dt"),
        )
    )
    return (
        _with_placement_id(tag_traffic, placements)
        .filter(F.isnull("placement_id"))
        .drop("placement_id")
    )


def find_new_unmapped_pages(fact: DataFrame) -> DataFrame:
    """Return pages with no mapped action, with row and impression counts for their first date in ``fact``."""
    return (
        fact.filter(F.col("action_cd") == UNMAPPED_ACTION)
        .groupBy("page_cd", "transaction_dt")
        .agg(F.count("*").alias("fact_rows"), F.sum("impressions").alias("impressions"))
        .groupBy("page_cd")
        .agg(
            F.min(F.struct("transaction_dt", "fact_rows", "impressions")).alias(
                "first_day"
            )
        )
        .select("page_cd", "first_day.*")
    )


def find_overlong_cities(fact: DataFrame) -> DataFrame:
    """Return routes where a raw city value exceeds the city code length."""
    raw_city_columns = list(CITY_COLUMNS.values())
    return (
        fact.filter(F.greatest(*map(F.length, raw_city_columns)) > CITY_CODE_LENGTH)
        .groupBy(*raw_city_columns)
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("impressions").alias("impressions"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
        )
    )


def count_duplicate_keys(
    fact: DataFrame, key_columns: Sequence[str], *, hashes_first: bool = False
) -> DataFrame:
    """Count rows, impressions, duplicate keys and all rows with a duplicate key, per date.

    With ``hashes_first``, the full keys are shuffled only if a duplicate hash is found. The result is the
    same either way. Use it for stored data where duplicates are not expected.
    """
    # Spark's hash skips nulls, so include a null indicator for each key column.
    key_hash = F.xxhash64(*key_columns, *map(F.isnull, key_columns))
    if hashes_first and fact.groupBy(key_hash).count().filter("count > 1").count() == 0:
        key_counts = fact.withColumn("copies", F.lit(1))
    else:
        key_counts = fact.groupBy(*key_columns).agg(
            F.count("*").alias("copies"), F.sum("impressions").alias("impressions")
        )
    is_duplicate = F.col("copies") > 1
    return key_counts.groupBy("transaction_dt").agg(
        F.sum("copies").alias("fact_rows"),
        F.sum("impressions").alias("impressions"),
        F.count_if(is_duplicate).alias("duplicate_groups"),
        F.sum(F.when(is_duplicate, F.col("copies")).otherwise(0)).alias(
            "duplicate_rows"
        ),
    )


def reconcile_impressions(
    events: DataFrame, input_files: DataFrame, placements: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile delivered and loaded impressions per day, given the ``select_input_files`` output behind ``fact``."""
    file_delivery_dates = (
        input_files.filter(F.col("feed") == EVENTS.name)
        .groupBy("file_path")
        .agg(F.collect_set("delivery_dt").alias("days"))
    )
    event_dt = epoch_date(F.col("date_time"))
    rejection_reason = _event_rejection_reason(~F.array_contains("days", event_dt))
    event_outcomes = _with_placement_id(
        events.join(broadcast_if_small(file_delivery_dates), "file_path", "left"),
        placements,
    ).select(
        event_dt.alias("event_dt"),
        F.when(F.isnull("days"), "not_selected")
        .otherwise(rejection_reason.otherwise("counted"))
        .alias("fate"),
        "is_imp",
    )
    delivered = event_outcomes.groupBy("event_dt").agg(
        F.sum("is_imp").alias("delivered"),
        *(
            F.sum(F.when(F.col("fate") == outcome, F.col("is_imp"))).alias(outcome)
            for outcome in _EVENT_OUTCOMES
        ),
    )
    loaded = fact.groupBy(F.col("transaction_dt").alias("event_dt")).agg(
        F.sum("impressions").alias("loaded")
    )
    reconciliation = delivered.join(loaded, "event_dt", "left").fillna(0)
    return reconciliation.withColumn("overcounted", F.col("loaded") - F.col("counted"))
