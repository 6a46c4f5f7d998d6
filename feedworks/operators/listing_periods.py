"""The vendor list of several days at once, and the periods for which each vendor was on it.

A set of days is held as the bits of one number, so a vendor that stays listed is one row and not one per day.
Bit 1 is the first of the days, and bit 0 stands for the time before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators import optin
from feedworks.operators.optin import (
    AGENCY_KEY,
    LIST_KEY,
    RULE_KEY,
    TARGET_KEY,
    VENDOR_KEY,
)

PERIOD_SCHEMA = """
    customer_id bigint, agency_cd string, vendor_type_cd string, vendor_cd string, from_dt date, to_dt date,
    file_id bigint, line_id bigint, first_sent_dt date"""
# With the time before them and the day after them, so many days fill the bits of a positive bigint.
MAX_DAYS = 61
# The agency leads because it makes the sort's prefix comparison decisive more often.
_SORT_KEY = ("agency_cd", "customer_id", *VENDOR_KEY)


def build_daily_lists(
    rule_log: DataFrame, load_days: DataFrame, masters: DataFrame, days: Sequence[date]
) -> DataFrame:
    """The rows of the ``optin.current_list`` of each of the ``days`` of ``masters``, once, with their ``listed_days``.

    The files in ``load_days`` count from their ``load_dt`` on, and all others throughout.
    """
    if len(days) > MAX_DAYS:
        raise ValueError(f"At most {MAX_DAYS} days can be listed at once.")
    days_before = F.size(
        F.filter(F.lit(list(days)), lambda day: day < F.col("load_dt"))
    )
    loads = load_days.select(
        "file_id", (-_bit_mask(days_before + 1)).alias("valid_days")
    )
    rules = (
        optin.get_active_rules(rule_log)
        .join(loads, "file_id", "left")
        .fillna(-1, "valid_days")
    )
    leaders = optin.get_latest_rule(rules, (*TARGET_KEY, *VENDOR_KEY, "valid_days"))
    places = masters.groupBy(*optin.LOCATION_COLUMNS).agg(
        F.bit_or(_day_bit(F.col("snapshot_dt"), days)).alias("covered_days")
    )
    by_target = optin.build_coverage(places, keep=["covered_days"]).groupBy(
        *TARGET_KEY, "agency_cd"
    )
    matches = optin.match_rules(
        leaders, by_target.agg(F.bit_or("covered_days").alias("covered_days"))
    )
    reaching = matches.selectExpr(
        *LIST_KEY, *RULE_KEY, "action_cd", "valid_days & covered_days AS days"
    )
    last_first = Window.partitionBy(*_SORT_KEY).orderBy(
        *map(F.desc, (*RULE_KEY, "action_cd"))
    )
    overridden = F.coalesce(
        F.bit_or("days").over(last_first.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    decisions = reaching.withColumn(
        "listed_days", _clear_bits(F.col("days"), overridden)
    )
    added = decisions.filter(
        (F.col("action_cd") == optin.ADD) & (F.col("listed_days") != 0)
    )
    return added.select(*LIST_KEY, *RULE_KEY, "listed_days")


def find_daily_over_limit(
    lists: DataFrame, days: Sequence[date], limit: int
) -> DataFrame:
    """The agencies that have more than ``limit`` vendors on a day of the ``daily_lists``, with their count."""
    alike = (
        lists.groupBy(*AGENCY_KEY, "listed_days")
        .count()
        .withColumn("snapshot_dt", F.explode(F.lit(list(days))))
    )
    listed = alike.filter(is_listed_on(F.col("snapshot_dt"), days))
    counts = listed.groupBy(*AGENCY_KEY, "snapshot_dt").agg(
        F.sum("count").alias("vendor_count")
    )
    return counts.filter(F.col("vendor_count") > limit)


def compute_blocked_days(offenders: DataFrame, days: Sequence[date]) -> DataFrame:
    """For each customer among the ``daily_offenders``, its ``blocked_days``, and the dates of its ``open_days``."""
    open_days = F.array_except(F.lit(list(days)), F.collect_set("snapshot_dt"))
    blocked_days = F.bit_or(_day_bit(F.col("snapshot_dt"), days))
    return offenders.groupBy("customer_id").agg(
        open_days.alias("open_days"), blocked_days.alias("blocked_days")
    )


def extend_periods(
    open_periods: DataFrame, lists: DataFrame, days: Sequence[date]
) -> DataFrame:
    """One row per unbroken series of ``days`` on which a vendor is listed, going on from the ``open_periods``.

    Each row of ``lists`` has its customer's ``blocked_days``, if any. ``to_dt`` is the first day after a series.
    """
    sightings = lists.select(
        *LIST_KEY, *RULE_KEY, "listed_days", "blocked_days"
    ).unionByName(
        open_periods.drop("to_dt").withColumn("listed_days", F.lit(1)),
        allowMissingColumns=True,
    )
    vendor = Window.partitionBy(*_SORT_KEY)
    totals = {
        "all_days": F.bit_or("listed_days").over(vendor),
        "blocked_days": F.max("blocked_days").over(vendor),
    }
    every_day = F.lit([1 << turn for turn in range(len(days) + 1)]).cast(
        "array<bigint>"
    )
    listed, start = F.col("all_days"), F.col("start")
    starts = _clear_bits(F.col("listed_days"), F.shiftleft(listed, 1))
    periods = sightings.withColumns(totals).withColumn("start", F.explode(every_day))
    # Adding the first day of a series carries through all its days, into the day after it.
    series = _clear_bits(listed, listed + start)
    day_after = _clear_bits(listed + start, listed)
    sent_days = _clear_bits(series, F.coalesce("blocked_days", F.lit(0)).bitwiseOR(1))
    return periods.filter(starts.bitwiseAND(start) != 0).select(
        *LIST_KEY,
        F.coalesce("from_dt", _first_date(start, days)).alias("from_dt"),
        _first_date(day_after, days).alias("to_dt"),
        *RULE_KEY,
        F.coalesce("first_sent_dt", _first_date(sent_days, days)).alias(
            "first_sent_dt"
        ),
    )


def is_listed_on(day: Column, days: Sequence[date]) -> Column:
    """True for the rows of the ``daily_lists`` that make up the list of one of the ``days``."""
    return F.col("listed_days").bitwiseAND(_day_bit(day, days)) != 0


def _day_bit(day: Column, days: Sequence[date]) -> Column:
    return _bit_mask(F.array_position(F.lit(list(days)), day))


def _bit_mask(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), number.cast("int"))


def _clear_bits(bits: Column, others: Column) -> Column:
    return bits.bitwiseAND(F.bitwise_not(others))


def _first_date(bits: Column, days: Sequence[date]) -> Column:
    """The date of the lowest bit; null if there is none, or it is not one of the ``days``."""
    return F.get(F.lit(list(days)), F.bit_count(_clear_bits(bits - 1, bits)) - 1)
