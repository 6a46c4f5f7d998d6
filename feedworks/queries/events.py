"""Queries that build, restate, validate and audit the daily fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import audit, facts, quality
from feedworks.plans.event_load import EventInputs, FactStore, backfill, load_events
from feedworks.plans.fact_repair import correct_city_codes
from feedworks.queries import RUN_DATE
from feedworks.scratch import Scratch, new_warehouse
from feedworks.sources.lookups import read_lookup
from feedworks.sources.tables import read_staged, read_table

# Start time of the initial run whose days the restatement queries reprocess.
EARLIER_RUN = datetime(2024, 3, 9, 13)
BACKFILL_DAYS = (
    date(2024, 3, 2),
    date(2024, 3, 3),
    date(2024, 3, 7),
    date(2024, 3, 11),
)


def pivot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot labels into host, agency, travel date and route columns per auction and date."""
    return facts.pivot_labels(read_table(spark, folder, "auction_labels"))


def auction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impressions and clicks by auction, date, tag, campaign and creative."""
    return facts.auction_totals(read_table(spark, folder, "ad_events"))


def daily_fact(
    spark: SparkSession, folder: str, *, same_day: bool = False
) -> DataFrame:
    """Aggregate impressions and clicks from all delivered rows by day, campaign, placement, agency and route."""
    tables = (
        read_table(spark, folder, name)
        for name in ("ad_events", "auction_labels", "placements")
    )
    page_actions = read_lookup(
        read_table(spark, folder, "landing_files"), "page_actions"
    )
    return facts.daily_fact(*tables, page_actions, same_day=same_day)


def daily_fact_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily fact, joining events only to labels from the same date to avoid double counting."""
    return daily_fact(spark, folder, same_day=True)


def due_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fact rows an initial event load would write, for reports that do not need a stored table."""
    inputs = EventInputs.from_tables(spark, folder)
    return inputs.fact_of(Scratch(spark).keep(inputs.due_files()))


def due_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the auction-level rows that ``due_fact`` aggregates.

    Reports that do their own aggregation can use these rows to skip the widest shuffle.
    """
    inputs = EventInputs.from_tables(spark, folder)
    return facts.normalize_codes(
        inputs.auctions_of(Scratch(spark).keep(inputs.due_files()))
    )


def _read_inputs_with_reports(spark: SparkSession, folder: str) -> EventInputs:
    return EventInputs.from_tables(spark, folder, read_staged(spark, folder, "report"))


def _build_loaded_store(inputs: EventInputs, run_date: date) -> FactStore:
    spark = inputs.landing.sparkSession
    store = FactStore(spark, new_warehouse(spark))
    load_events(inputs, store, run_date)
    return store


def build_restated_store(
    inputs: EventInputs, earlier_run: datetime, run_date: date
) -> FactStore:
    """Load a new store with the inputs as of ``earlier_run``, then restate it using all inputs."""
    store = _build_loaded_store(inputs.as_of(earlier_run), earlier_run.date())
    load_events(inputs, store, run_date)
    return store


def event_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the event load against an empty warehouse, and return the fact table."""
    return _build_loaded_store(
        _read_inputs_with_reports(spark, folder), run_date
    ).read_fact()


def event_restatement(
    spark: SparkSession,
    folder: str,
    earlier_run: datetime = EARLIER_RUN,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load events as of ``earlier_run``, restate using all inputs, and return the current and archived fact rows."""
    store = build_restated_store(
        EventInputs.from_tables(spark, folder), earlier_run, run_date
    )
    fact = store.read_fact().select(F.lit("fact").alias("store"), "*")
    return fact.union(
        store.archive.read().select(
            F.lit("archive"), *facts.FACT_COLUMNS, "original_load_dt"
        )
    )


def event_backfill(
    spark: SparkSession,
    folder: str,
    days: Collection[date] = BACKFILL_DAYS,
    earlier_run: datetime = EARLIER_RUN,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load events as of ``earlier_run``, backfill ``days``, and return totals and archived row counts per date."""
    inputs = EventInputs.from_tables(spark, folder)
    store = _build_loaded_store(inputs.as_of(earlier_run), earlier_run.date())
    backfill(inputs, store, run_date, days)
    agg_exprs = (
        F.count("*").alias("row_count"),
        *facts.sum_measure_exprs(),
        F.max("load_dt").alias("load_dt"),
    )
    archived_counts = (
        store.archive.read()
        .groupBy("transaction_dt")
        .agg(F.count("*").alias("rows_removed"))
    )
    return (
        store.read_fact()
        .groupBy("transaction_dt")
        .agg(*agg_exprs)
        .join(archived_counts, "transaction_dt", "left")
        .fillna(0)
    )


def city_code_update(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the fact table, correct its city codes using the ``city_fixes`` lookup, and return it."""
    inputs = EventInputs.from_tables(spark, folder)
    store = _build_loaded_store(inputs, run_date)
    correct_city_codes(store, read_lookup(inputs.landing, "city_fixes"), run_date)
    return store.read_fact()


def load_audit(
    spark: SparkSession,
    folder: str,
    earlier_run: datetime = EARLIER_RUN,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Audit a load and its restatement, returning control, staged, stored and removed counts per run and day."""
    audit_log = build_restated_store(
        _read_inputs_with_reports(spark, folder), earlier_run, run_date
    ).audit.read()
    return audit_log.select(
        F.col("load_ts").cast("date").alias("load_dt"),
        "transaction_dt",
        *audit.AUDIT_METRICS,
    )


def reconciliation_report(
    spark: SparkSession,
    folder: str,
    earlier_run: datetime = EARLIER_RUN,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reconcile loaded impressions with control totals for each audited day, the prior day and the prior week."""
    return audit.reconciliation(
        build_restated_store(
            _read_inputs_with_reports(spark, folder), earlier_run, run_date
        ).audit.read()
    )


def unknown_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Find ad tags missing from the placements table, with the traffic dropped as a result."""
    return quality.find_unknown_placements(
        read_table(spark, folder, "ad_events"), read_table(spark, folder, "placements")
    )


def quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events from due days that the fact table excludes: incomplete, held back or with an unknown tag."""
    inputs = EventInputs.from_tables(spark, folder)
    return quality.find_invalid_events(
        inputs.deliveries(Scratch(spark).keep(inputs.due_files())).events,
        inputs.placements,
    )


def new_unmapped_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages with no action mapping, with the date each first appears in the fact table."""
    return quality.find_new_unmapped_pages(due_fact(spark, folder))


def overlong_city_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes in the fact table that contain a city name instead of a city code."""
    return quality.find_overlong_cities(due_fact(spark, folder))


def fact_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows per day that have duplicate keys because their source codes differed only in case."""
    return quality.count_duplicate_keys(
        due_fact(spark, folder), [*facts.FACT_GRAIN, "action_cd"]
    ).drop("impressions")


def impression_gap_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily delivered impressions into unselected, rejected, held back, dropped, loaded and duplicated."""
    inputs = EventInputs.from_tables(spark, folder)
    due_files = Scratch(spark).keep(inputs.due_files())
    events = read_table(spark, folder, "ad_events")
    return quality.reconcile_impressions(
        events, due_files, inputs.placements, inputs.auctions_of(due_files)
    )
