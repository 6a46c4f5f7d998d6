"""Integrity checks and range joins on the validity intervals of SCD Type 2 history.

These operators avoid cross-joining a key's versions or sorting them in a single task. Work is partitioned
by key and time bin, so a key with many versions or events is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.times import (
    OPEN_END,
    SECONDS_PER_DAY,
    epoch_date,
    first_whole_second,
    is_open,
    timestamp_literal,
)
from feedworks.operators.facts import count_event_exprs, sum_measure_exprs
from feedworks.operators.joins import splittable

# Bin widths for the as-of join, in seconds.
_BIN_SECONDS = {"day": SECONDS_PER_DAY, "slot": 300}


def _is_valid_interval() -> Column:
    """Return a predicate for versions with non-null bounds and a positive duration."""
    return (F.col("effective_ts") < F.col("discontinue_ts")).eqNullSafe(True)


def find_integrity_violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with multiple open rows, invalid intervals, overlaps or gaps, with a count of each.

    A version overlaps if it starts before the latest end of the preceding versions, and leaves a gap if it
    starts after. That running maximum is computed in two stages: across a key's days, then within each day.
    """
    # Invalid intervals are excluded from the running maximum, so their day is only used for partitioning.
    day = F.coalesce(
        "effective_ts", "discontinue_ts", timestamp_literal(OPEN_END)
    ).cast("date")
    intervals = history.groupBy(*key, "effective_ts", "discontinue_ts").agg(
        F.count("*").alias("copies")
    )
    intervals = intervals.withColumn("day", day)
    valid_end = F.when(_is_valid_interval(), F.col("discontinue_ts"))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy(*key).orderBy("day").rowsBetween(*preceding_frame)
    )
    intraday_window = (
        Window.partitionBy(*key, "day")
        .orderBy("effective_ts", "discontinue_ts")
        .rowsBetween(*preceding_frame)
    )
    daily_max_ends = intervals.groupBy(*key, "day").agg(
        F.max(valid_end).alias("day_end")
    )
    prior_max_ends = daily_max_ends.select(
        *key, "day", F.max("day_end").over(prior_days_window).alias("carried_end")
    )
    with_latest_end = intervals.join(prior_max_ends, [*key, "day"]).withColumn(
        "latest_end",
        F.when(
            _is_valid_interval(),
            F.greatest("carried_end", F.max(valid_end).over(intraday_window)),
        ),
    )

    def count_versions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    # When versions share an identical interval, each one after the first counts as an overlap.
    duplicate_count = count_versions(_is_valid_interval()) - F.count_if(
        _is_valid_interval()
    )
    counts = with_latest_end.groupBy(*key).agg(
        F.sum("copies").alias("versions"),
        count_versions(is_open(F.col("discontinue_ts"))).alias("open_rows"),
        count_versions(~_is_valid_interval()).alias("bad_intervals"),
        (
            F.count_if(F.col("effective_ts") < F.col("latest_end")) + duplicate_count
        ).alias("overlap_count"),
        F.count_if(F.col("effective_ts") > F.col("latest_end")).alias("gap_count"),
    )
    return counts.filter(
        (F.col("open_rows") > 1)
        | (F.greatest("bad_intervals", "overlap_count", "gap_count") > 0)
    )


def _explode_by_day(history: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Explode each version into one row per ``day`` in its interval on which its key appears in ``points``."""
    days_by_key = (
        points.select(key, "day")
        .distinct()
        .groupBy(key)
        .agg(F.collect_list("day").alias("days"))
    )
    start_date = F.col("effective_ts").cast("date")
    end_date = F.col("discontinue_ts").cast("date")
    overlapping_days = F.filter("days", lambda day: day.between(start_date, end_date))
    return (
        history.join(splittable(days_by_key), key)
        .withColumn("day", F.explode(overlapping_days))
        .drop("days")
    )


def overlap_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join overlapping versions of two histories on ``key``, with ``valid_from`` and ``valid_to`` bounding the overlap.

    Two intervals overlap when one starts inside the other. Each version is therefore compared only with
    versions on the other side that start on a day it spans, so the cost scales with the output size.
    """
    left, right = (
        side.filter(_is_valid_interval() & F.col(key).isNotNull()).distinct()
        for side in (left, right)
    )

    def join_on_start_day(later: DataFrame, earlier: DataFrame) -> DataFrame:
        starts = later.withColumnsRenamed(
            {"effective_ts": "valid_from", "discontinue_ts": "valid_to"}
        )
        starts = starts.withColumn("day", F.col("valid_from").cast("date"))
        pairs = starts.join(_explode_by_day(earlier, starts, key), [key, "day"])
        return pairs.filter(F.col("valid_from") < F.col("discontinue_ts"))

    left_later = join_on_start_day(left, right).filter(
        F.col("valid_from") >= F.col("effective_ts")
    )
    right_later = join_on_start_day(right, left).filter(
        F.col("valid_from") > F.col("effective_ts")
    )
    return (
        left_later.unionByName(right_later)
        .withColumn("valid_to", F.least("valid_to", "discontinue_ts"))
        .drop("day", "effective_ts", "discontinue_ts")
    )


def aggregate_delivery_by_second(events: DataFrame) -> DataFrame:
    """Aggregate events per campaign and second, producing at most 86,400 rows per campaign per day."""
    return events.groupBy(F.col("line_item_id").alias("campaign_id"), "date_time").agg(
        *count_event_exprs()
    )


def aggregate_delivery_by_order(
    delivery_by_second: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Roll up the output of ``aggregate_delivery_by_second`` by each campaign's insertion order as of event time.

    Overlapping versions are resolved by latest start, then highest order code, so each event is counted
    once. Versions are split into daily bins, and those covering a full day are deduplicated. The rest are split
    into five-minute slots, so each second is only compared with versions that start or end in its slot.
    """
    epoch_seconds = F.col("date_time")
    points = delivery_by_second.withColumns(
        {
            name: epoch_seconds - F.pmod(epoch_seconds, F.lit(width))
            for name, width in _BIN_SECONDS.items()
        }
    )
    spans = campaigns.filter(_is_valid_interval()).select(
        "campaign_id",
        first_whole_second(F.col("effective_ts")).alias("span_from"),
        first_whole_second(F.col("discontinue_ts")).alias("span_to"),
        F.struct("effective_ts", "insertion_order_cd").alias("version"),
    )
    day_spans = _split_spans_into_bins(spans, points, ["campaign_id"], "day")
    is_full_day = F.col("span_to") - F.col("span_from") == _BIN_SECONDS["day"]
    full_day_versions = day_spans.filter(is_full_day).select(
        "campaign_id", "day", F.col("version").alias("day_version")
    )
    slot_spans = _split_spans_into_bins(
        day_spans.filter(~is_full_day), points, ["campaign_id", "day"], "slot"
    )
    slot_versions = slot_spans.drop("day").withColumnsRenamed(
        {"campaign_id": "span_campaign_id", "slot": "span_slot"}
    )
    join_condition = "campaign_id = span_campaign_id AND slot = span_slot AND date_time >= span_from AND date_time < span_to"
    return (
        points.join(slot_versions, F.expr(join_condition), "left")
        .groupBy(*points.columns)
        .agg(F.max("version").alias("slot_version"))
        .groupBy("campaign_id", "day", "slot_version")
        .agg(*sum_measure_exprs())
        .join(full_day_versions, ["campaign_id", "day"], "left")
        .withColumn("version", F.greatest("day_version", "slot_version"))
        .groupBy(
            epoch_date(F.col("day")).alias("transaction_dt"),
            "campaign_id",
            F.isnotnull("version").alias("has_version"),
            F.col("version.insertion_order_cd").alias("insertion_order_cd"),
        )
        .agg(*sum_measure_exprs())
    )


def _split_spans_into_bins(
    spans: DataFrame, points: DataFrame, key: list[str], bin_column: str
) -> DataFrame:
    """Clip spans to each bin in which their key has a point, keeping the highest version per clipped interval."""
    width = _BIN_SECONDS[bin_column]
    span_from = F.col("span_from")
    span_to = F.col("span_to")
    bins_by_key = (
        points.select(*key, bin_column)
        .distinct()
        .groupBy(*key)
        .agg(F.collect_list(bin_column).alias("starts"))
    )
    overlapping_bins = F.filter(
        "starts", lambda start: (start < span_to) & (start + width > span_from)
    )
    return (
        spans.join(splittable(bins_by_key), key)
        .withColumn(bin_column, F.explode(overlapping_bins))
        .groupBy(
            *key,
            bin_column,
            F.greatest(span_from, F.col(bin_column)).alias("span_from"),
            F.least(span_to, F.col(bin_column) + width).alias("span_to"),
        )
        .agg(F.max("version").alias("version"))
    )
