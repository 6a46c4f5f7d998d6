"""Queries on a reseller's daily extract."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import date_range
from feedworks.operators import audit, optin, reseller
from feedworks.plans.event_load import EventInputs
from feedworks.plans.priming import append_audit_history
from feedworks.plans.reseller_extract import (
    ResellerInputs,
    ResellerStore,
    send_extracts,
)
from feedworks.queries import RUN_DATE
from feedworks.queries.deliveries import parsed_manifests
from feedworks.queries.events import (
    EARLIER_RUN,
    due_auctions,
    due_fact,
    build_restated_store,
)
from feedworks.scratch import new_warehouse
from feedworks.sources.tables import read_staged, read_table

RESELLER = "Velmora Media"


def _read_histories(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "order_history"), read_table(
        spark, folder, "campaign_history"
    )


def _read_agency_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return reseller.parse_agency_profiles(read_staged(spark, folder, "profiles"))


def _delivery_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the earliest (``first_dt``) and latest (``last_dt``) manifest transaction dates."""
    bounds = (
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
    return parsed_manifests(spark, folder).agg(*bounds)


def reseller_extract(
    spark: SparkSession, folder: str, name: str = RESELLER, master_date: date = RUN_DATE
) -> DataFrame:
    """Backfill one extract per loaded date and return all sent rows."""
    store = ResellerStore(spark, new_warehouse(spark), name)
    first_dt, last_dt = _delivery_period(spark, folder).first()
    if first_dt is not None:
        delay = timedelta(reseller.EXTRACT_DELAY_DAYS)
        inputs = ResellerInputs.from_tables(
            spark, folder, due_auctions(spark, folder), master_date
        )
        send_extracts(inputs, store, last_dt + delay, since=first_dt + delay)
    return store.sent_rows.read()


def reseller_campaigns(
    spark: SparkSession, folder: str, name: str = RESELLER
) -> DataFrame:
    """Refresh and return the staging table of the reseller's current campaigns and insertion orders."""
    return ResellerStore(spark, new_warehouse(spark), name).refill_campaigns(
        *_read_histories(spark, folder)
    )


def agency_directory(
    spark: SparkSession, folder: str, master_date: date = RUN_DATE
) -> DataFrame:
    """Return each agency's name and country from the agency master, falling back to its profile."""
    master_df = optin.get_master_as_of(
        read_table(spark, folder, "agency_master"), master_date
    )
    return reseller.build_agency_directory(
        master_df, _read_agency_profiles(spark, folder)
    )


def upstream_freshness(
    spark: SparkSession,
    folder: str,
    first_run: date = date(2024, 3, 3),
    last_run: date = date(2024, 3, 16),
) -> DataFrame:
    """For each run date of a period, whether the agency master and the profiles hold recent rows."""
    run_dates_df = date_range(spark, first_run, last_run, "run_dt")
    return reseller.check_agency_source_freshness(
        read_table(spark, folder, "agency_master"),
        _read_agency_profiles(spark, folder),
        run_dates_df,
    )


def extract_gates(spark: SparkSession, folder: str, name: str = RESELLER) -> DataFrame:
    """Check whether the reseller's extract can be sent for each date in the delivery period."""
    dates_df = _delivery_period(spark, folder).select(
        F.explode(F.sequence("first_dt", "last_dt")).alias("transaction_dt")
    )
    campaigns_df = reseller.get_reseller_campaigns(
        *_read_histories(spark, folder), name
    )
    return reseller.extract_gates(
        dates_df,
        reseller.aggregate_agency_totals(due_fact(spark, folder)),
        campaigns_df,
    )


def extract_audit_history_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the legacy history of sent extracts into an empty audit table and return its rows."""
    table = append_audit_history(
        read_table(spark, folder, "landing_files"), new_warehouse(spark), run_date
    )
    return table.read().drop("impressions", "clicks")


def extract_audit(
    spark: SparkSession,
    folder: str,
    name: str = RESELLER,
    as_of: date = date(2024, 3, 15),
) -> DataFrame:
    """Return the purged audit table (legacy history plus one row per extract) with the latest records flagged."""
    warehouse = new_warehouse(spark)
    append_audit_history(read_table(spark, folder, "landing_files"), warehouse, as_of)
    campaigns_df = reseller.get_reseller_campaigns(
        *_read_histories(spark, folder), name
    )
    store = ResellerStore(spark, warehouse, name)
    totals_df = reseller.aggregate_agency_totals(due_auctions(spark, folder))
    store.record_extracts(
        reseller.build_reseller_totals(totals_df, campaigns_df), as_of
    )
    return reseller.mark_latest(store.audit.read())


def restatement_corrections(
    spark: SparkSession,
    folder: str,
    name: str = RESELLER,
    earlier_run: datetime = EARLIER_RUN,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return metrics changed by a restatement, by campaign and agency, flagging those sent to the reseller."""
    store = build_restated_store(
        EventInputs.from_tables(spark, folder), earlier_run, run_date
    )
    campaigns_df = reseller.get_reseller_campaigns(
        *_read_histories(spark, folder), name
    )
    return reseller.flag_reseller_campaigns(
        audit.find_restatement_diffs(store.archive.read(), store.read_fact()),
        campaigns_df,
    )
