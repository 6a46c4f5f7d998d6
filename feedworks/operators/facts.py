"""Build the daily fact table: impressions and clicks per day, campaign, placement, agency and route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import column_names
from feedworks.functions.parsing import parse_compact_date
from feedworks.functions.times import epoch_date
from feedworks.operators.joins import (
    broadcast_if_small,
    build_hot_key_predicate,
    salted_join,
)
from feedworks.sources.feeds import EVENTS, LABELS

TRAVEL_DATE_KEY = "pdt"
# Maps each label key used by the fact table to its target column.
LABEL_COLUMNS = {
    "hst": "host_cd",
    "pcc": "pcc",
    TRAVEL_DATE_KEY: "segment_start_dt",
    "ecy": "kv_ecy_start_city_value",
    "aac": "kv_aac_end_city_value",
}
# Maps each city code column to the raw label column it is derived from.
CITY_COLUMNS = {
    "segment_start_city_cd": "kv_ecy_start_city_value",
    "segment_end_city_cd": "kv_aac_end_city_value",
}
UNMAPPED_ACTION = "OTH"
_PLACEMENT_COLUMNS = {
    "placement_id": "tag_id",
    "publisher_name": "site_cd",
    "position": "position_cd",
}

FACT_GRAIN = (
    "transaction_dt",
    "campaign_id",
    "creative_id",
    "site_cd",
    "page_cd",
    "position_cd",
    *LABEL_COLUMNS.values(),
)
FACT_SCHEMA = """
    transaction_dt date, campaign_id bigint, creative_id bigint, site_cd string, page_cd string,
    position_cd string, host_cd string, action_cd string, pcc string, segment_start_dt date,
    kv_ecy_start_city_value string, segment_start_city_cd string, kv_aac_end_city_value string,
    segment_end_city_cd string, impressions bigint, clicks bigint"""
FACT_COLUMNS = column_names(FACT_SCHEMA)


def sum_measure_exprs() -> list[Column]:
    """Return aggregate expressions that sum ``impressions`` and ``clicks``."""
    return [F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")]


def count_event_exprs() -> list[Column]:
    """Return aggregate expressions that count ``impressions`` and ``clicks`` from event rows."""
    return [F.sum("is_imp").alias("impressions"), F.sum("is_click").alias("clicks")]


def pivot_labels(labels: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Pivot key-value rows into one row per auction, ``label_dt`` and combination of ``within`` columns.

    Each column takes the maximum string value for its key. The travel date is parsed after aggregation,
    and is null if the selected string is not a valid date.
    """
    pivot_exprs = [
        F.max(F.when(F.col("key") == key, F.col("value"))).alias(name)
        for key, name in LABEL_COLUMNS.items()
    ]
    return (
        LABELS.complete_rows(labels)
        .groupBy(
            "auction_id_64", *within, epoch_date(F.col("date_time")).alias("label_dt")
        )
        .agg(*pivot_exprs)
        .withColumn("segment_start_dt", parse_compact_date(F.col("segment_start_dt")))
    )


def auction_totals(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate complete events by auction, date, tag, campaign, creative and the ``within`` columns."""
    return (
        EVENTS.complete_rows(events)
        .groupBy(
            "auction_id_64",
            *within,
            epoch_date(F.col("date_time")).alias("transaction_dt"),
            "tag_id",
            F.col("line_item_id").alias("campaign_id"),
            "creative_id",
        )
        .agg(*count_event_exprs())
    )


def enrich_auctions(
    events: DataFrame,
    labels: DataFrame,
    placements: DataFrame,
    *,
    within: Sequence[str] = (),
    same_day: bool = False,
) -> DataFrame:
    """Join ``auction_totals`` to raw label and placement values. Rows with unknown tags are dropped.

    An event joins to every label row for its auction, so labels on two dates duplicate it, unless
    ``same_day`` restricts the join to the event's date. ``within`` lists additional join keys present in
    both feeds. Both feeds are aggregated before the join. A replayed auction id can still have many
    tags and campaigns, so these hot keys are salted. If there are none, the aggregation and the join
    share a single shuffle of the events.
    """
    pivoted = pivot_labels(labels, within)
    join_keys = ["auction_id_64", *within]
    is_hot_key = build_hot_key_predicate(events, "auction_id_64")
    if same_day:
        pivoted = pivoted.withColumnRenamed("label_dt", "transaction_dt")
        join_keys.append("transaction_dt")
    elif is_hot_key is None:
        events = events.repartition(*join_keys)
    placement_lookup = placements.withColumnsRenamed(_PLACEMENT_COLUMNS)
    labelled = salted_join(
        auction_totals(events, within), pivoted, join_keys, is_hot_key
    )
    return labelled.join(placement_lookup, "tag_id")


def aggregate_to_fact_grain(auctions: DataFrame) -> DataFrame:
    """Aggregate enriched auctions to the fact table's grain."""
    return auctions.groupBy(*FACT_GRAIN).agg(*sum_measure_exprs())


def normalize_codes(df: DataFrame) -> DataFrame:
    """Uppercase the page, host and agency codes, and add the city codes. Resulting duplicates are not merged."""
    source_cols = {
        "page_cd": "page_cd",
        "host_cd": "host_cd",
        "pcc": "pcc",
        **CITY_COLUMNS,
    }
    return df.withColumns(
        {code_col: F.upper(raw_col) for code_col, raw_col in source_cols.items()}
    )


def standardize(aggregated: DataFrame, page_actions: DataFrame) -> DataFrame:
    """Convert aggregated rows to fact rows: uppercase the codes and map each page to its action."""
    action_lookup = page_actions.groupBy("page_cd").agg(
        F.max("action_cd").alias("action_cd")
    )
    action = F.when(
        F.col("page_cd").isNotNull(), F.coalesce("action_cd", F.lit(UNMAPPED_ACTION))
    )
    mapped = normalize_codes(aggregated).join(
        broadcast_if_small(action_lookup), "page_cd", "left"
    )
    return mapped.withColumn("action_cd", action).select(*FACT_COLUMNS)


def daily_fact(
    events: DataFrame,
    labels: DataFrame,
    placements: DataFrame,
    page_actions: DataFrame,
    *,
    same_day: bool = False,
) -> DataFrame:
    """Build the fact table from all given events and labels, regardless of source file."""
    return standardize(
        aggregate_to_fact_grain(
            enrich_auctions(events, labels, placements, same_day=same_day)
        ),
        page_actions,
    )


def filter_manifest_events(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return complete events from files marked present in ``manifests.data_files``, regardless of date."""
    paths = files.filter(F.col("present") & (F.col("feed") == EVENTS.name)).select(
        "file_path"
    )
    return EVENTS.complete_rows(events).join(
        broadcast_if_small(paths), "file_path", "left_semi"
    )


def is_delivery_date_mismatch() -> Column:
    """Return a predicate that is true when an event's date differs from its delivery date.

    Loads overwrite whole days, so loading such an event would replace all data for its date with that one row.
    """
    return epoch_date(F.col("date_time")) != F.col("delivery_dt")


def enrich_auctions_by_delivery(
    events: DataFrame, labels: DataFrame, placements: DataFrame
) -> DataFrame:
    """Enrich auctions for multiple days at once, using only rows with the matching ``delivery_dt`` for each day."""
    return enrich_auctions(
        events.filter(~is_delivery_date_mismatch()),
        labels,
        placements,
        within=["delivery_dt"],
    )


def summarize_city_fixes(fixes: DataFrame) -> DataFrame:
    """Return the number of distinct replacement codes and the minimum code for each ``city_value``."""
    distinct_fixes = fixes.dropna().distinct()
    return distinct_fixes.groupBy("city_value").agg(
        F.count("*").alias("choices"), F.min("city_cd").alias("city_cd")
    )


def fix_city_codes(fact: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace city codes that have exactly one fix, and flag changed rows with ``is_updated``.

    A code that differs from its raw value has already been corrected and is left unchanged, so fixes never chain.
    """
    unambiguous_fixes = broadcast_if_small(
        summarize_city_fixes(fixes).filter(F.col("choices") == 1).drop("choices")
    )
    fixed = fact.withColumn("is_updated", F.lit(False))
    for code_col, raw_col in CITY_COLUMNS.items():
        corrected = F.coalesce(
            F.when(F.col(code_col) == F.upper(raw_col), F.col("city_cd")), code_col
        )
        fixed = (
            fixed.join(
                unambiguous_fixes.withColumnRenamed("city_value", code_col),
                code_col,
                "left",
            )
            .withColumns(
                {
                    code_col: corrected,
                    "is_updated": F.col("is_updated")
                    | ~corrected.eqNullSafe(F.col(code_col)),
                }
            )
            .drop("city_cd")
        )
    return fixed.select(*fact.columns, "is_updated")
