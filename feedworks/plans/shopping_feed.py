"""Shopping feed job: build daily request and response feeds and write per-subscriber extracts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import fields
from datetime import date, time
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.findings import ERROR, WARNING, as_findings
from feedworks.frames import union_all, values_frame
from feedworks.operators import shopping
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.operators.shopping import ShoppingLookups
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.extracts import (
    replace_extracts,
    write_empty_extracts,
    write_extracts,
)
from feedworks.sinks.tables import DatePartitionedTable, FindingsLog, RunLedger

# If this lookup is empty there are no subscribers, so days would be marked finished without any extracts.
_REQUIRED_LOOKUP = "carrier_config"

_FEED_SCHEMAS = {
    "request": """
        shop_dt date, carrier_cd string, origin string, destination string, requests bigint,
        robotic_requests bigint, agencies bigint""",
    "response": """
        request_id bigint, carrier_cd string, shop_dt date, shop_dttm timestamp_ntz, agency_cd string,
        origin string, destination string, is_robotic boolean, offers bigint, lowest_fare decimal(18,2),
        fare_index double, category_sets string""",
}
# Control total column for each feed. Carriers use its sum to verify that an extract is complete.
_MEASURES = {"request": "requests", "response": "offers"}
_EXTRACT_KEY = ["shop_dt", "carrier_cd"]
_LOG_SCHEMA = "shop_dt date, kind string, carrier_cd string, file_name string, row_count bigint, measure_total bigint"


class ShoppingStore:
    """Shopping feed tables and outbox, stored under ``shopping`` in the warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        environment: str = "PROD",
        version: str = "v1",
    ) -> None:
        root = f"{warehouse}/shopping"
        self.spark = spark
        self.feeds = {
            kind: DatePartitionedTable(spark, f"{root}/{kind}_feed", schema, "shop_dt")
            for kind, schema in _FEED_SCHEMAS.items()
        }
        self.extract_log = DatePartitionedTable(
            spark, f"{root}/extract_log", _LOG_SCHEMA, "shop_dt"
        )
        self.finished_days = RunLedger(spark, f"{root}/finished_days", "shop_dt date")
        self.outbox = f"{root}/outbox"
        self.findings = FindingsLog(spark, warehouse, "shopping_feed")
        self._release = f"{environment}_{version}"

    def file_name(self) -> Column:
        """Build the extract file name from the ``kind``, ``shop_dt`` and ``carrier_cd`` columns."""
        parts = (
            "kind",
            F.lit(self._release),
            F.col("shop_dt").cast("string"),
            "carrier_cd",
        )
        return F.concat(F.lit("shop_"), F.concat_ws("_", *parts), F.lit(".csv"))


def publish_days(
    requests: DataFrame,
    responses: DataFrame,
    lookups: ShoppingLookups,
    store: ShoppingStore,
    run_date: date,
    *,
    first: date = date.min,
    last: date = date.max,
    redo: bool = False,
) -> list[date]:
    """Publish feeds and extracts for each ready day from ``first`` to ``last``, and return those days.

    Days are marked finished only after all writes succeed, and are then skipped unless ``redo`` is set.
    Republishing a day overwrites its rows and all its extracts in ``outbox/<kind>/day=<date>``.
    """
    run_id = str(store.finished_days.last() + 1)
    finished_days = (
        set()
        if redo
        else collect_distinct_dates(
            store.finished_days.read_other_runs(run_id), "shop_dt"
        )
    )
    unfinished_filter = in_period(first, last, without=finished_days)
    readiness_rows, empty_lookups = run_concurrently(
        store.spark,
        shopping.check_day_readiness(
            requests.filter(unfinished_filter), responses.filter(unfinished_filter)
        ).collect,
        partial(_find_empty_lookups, lookups),
    )
    pending_days = [row.shop_dt for row in readiness_rows if not row.is_ready]
    record_findings = partial(
        store.findings.record,
        _build_findings(store.spark, pending_days, empty_lookups),
        run_date,
    )
    ready_days = sorted(row.shop_dt for row in readiness_rows if row.is_ready)
    if not ready_days or _REQUIRED_LOOKUP in empty_lookups:
        record_findings()
        return []

    ready_filter = in_period(
        ready_days[0], ready_days[-1], without=finished_days
    ) & shopping.shop_dt().isin(ready_days)
    requests, responses = requests.filter(ready_filter), responses.filter(ready_filter)
    subscribers = shopping.get_active_subscribers(
        lookups.carrier_config, F.lit(ready_days)
    )
    with Scratch(store.spark) as scratch:
        publish = partial(
            _publish_feed,
            subscribers=subscribers,
            store=store,
            days=ready_days,
            scratch=scratch,
        )
        *extract_logs, _ = run_concurrently(
            store.spark,
            lambda: publish("request", shopping.build_request_feed(requests, lookups)),
            lambda: publish(
                "response", shopping.build_response_feed(requests, responses, lookups)
            ),
            record_findings,
        )
        store.extract_log.replace_days(union_all(extract_logs), ready_days)
    store.finished_days.append(
        values_frame(store.spark, ready_days, "shop_dt", "date"), run_id
    )
    return ready_days


def in_period(first: date, last: date, without: Collection[date] = ()) -> Column:
    """Build a predicate for the days from ``first`` to ``last`` inclusive, excluding those in ``without``.

    Uses ranges on ``shop_dttm`` to allow predicate pushdown.
    """
    excluded_ordinals = sorted(
        day.toordinal() for day in without if first <= day <= last
    )
    exclusive_bounds = pairwise(
        [first.toordinal() - 1, *excluded_ordinals, last.toordinal() + 1]
    )
    date_ranges = (
        (date.fromordinal(lower + 1), date.fromordinal(upper - 1))
        for lower, upper in exclusive_bounds
        if upper > lower + 1
    )
    predicates = (
        f"shop_dttm BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end} {time.max}'"
        for start, end in date_ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def _publish_feed(
    kind: str,
    rows: DataFrame,
    *,
    subscribers: DataFrame,
    store: ShoppingStore,
    days: list[date],
    scratch: Scratch,
) -> DataFrame:
    """Overwrite a feed's partitions for ``days``, write extracts from them, and return one log row per extract."""
    store.feeds[kind].replace_days(rows, days)
    stored_feed = store.feeds[kind].read_days(days)
    control_totals = stored_feed.groupBy(*_EXTRACT_KEY).agg(
        F.count("*").alias("row_count"), F.sum(_MEASURES[kind]).alias("measure_total")
    )
    subscriber_files = subscribers.filter(F.col("kind") == kind).withColumn(
        "file_name", store.file_name()
    )
    extract_log = scratch.keep(
        subscriber_files.join(control_totals, _EXTRACT_KEY, "left").fillna(0)
    )
    outbox = f"{store.outbox}/{kind}"
    extract_files = extract_log.select(
        *_EXTRACT_KEY, "file_name", "row_count", F.col("shop_dt").alias("day")
    )
    extract_rows = stored_feed.join(extract_files, _EXTRACT_KEY).select(
        *stored_feed.columns, "file_name", "day"
    )
    # Replace existing day folders in full: they may contain stale extracts for unsubscribed carriers.
    existing_days = [
        day for day in days if filesystem.exists(store.spark, f"{outbox}/day={day}")
    ]
    for day in existing_days:
        replace_extracts(
            extract_rows.filter(F.col("shop_dt") == day).drop("day"),
            f"{outbox}/day={day}",
        )
    write_extracts(
        extract_rows.filter(~F.col("shop_dt").isin(existing_days)),
        outbox,
        folders=["day"],
    )
    write_empty_extracts(
        extract_files.filter(F.col("row_count") == 0),
        stored_feed.columns,
        outbox,
        folders=["day"],
    )
    return extract_log


def _find_empty_lookups(lookups: ShoppingLookups) -> list[str]:
    names = [field.name for field in fields(lookups)]
    non_empty = union_all(
        getattr(lookups, name).select(F.lit(name).alias("name")) for name in names
    ).distinct()
    return sorted(set(names) - {row.name for row in non_empty.collect()})


def _build_findings(
    spark: SparkSession, pending_days: list[date], empty_lookups: list[str]
) -> DataFrame:
    subject = F.col("subject")
    readiness_findings = as_findings(
        values_frame(spark, pending_days, "subject", "date"),
        "day_not_ready",
        WARNING,
        subject=subject,
        detail="has no request, or no response in its last hour",
    )
    severity = F.when(subject == _REQUIRED_LOOKUP, ERROR).otherwise(WARNING)
    lookups = values_frame(spark, empty_lookups, "subject", "string")
    return readiness_findings.union(
        as_findings(
            lookups,
            "lookup_not_loaded",
            severity,
            subject=subject,
            detail="has no rows",
        )
    )
