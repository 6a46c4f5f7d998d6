"""Operational queries for monitoring the daily jobs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators.reseller import EXTRACT_COLUMNS
from feedworks.plans.daily import (
    DailyRun,
    JobFailedError,
    Sources,
    build_findings_report,
)
from feedworks.plans.reseller_extract import ResellerStore
from feedworks.queries import RUN_DATE
from feedworks.queries.events import EARLIER_RUN
from feedworks.queries.reseller import RESELLER
from feedworks.scratch import new_warehouse


def run_findings_report(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    since: date = date(2024, 3, 2),
) -> DataFrame:
    """Run the six daily jobs against an empty warehouse, and return all recorded warnings and errors."""
    warehouse = new_warehouse(spark)
    # Job failures are included in the report rather than raised.
    with suppress(JobFailedError):
        DailyRun(
            Sources(spark, folder), warehouse, run_date, [RESELLER], since
        ).run_all()
    return build_findings_report(spark, warehouse, run_date)


def ad_daily_run(
    spark: SparkSession,
    folder: str,
    first_run: date = date(2024, 3, 16),
    second_run: date = date(2024, 3, 27),
) -> DataFrame:
    """Run the ad jobs on the inputs before a cutoff, then on all inputs. Return all rows sent to the reseller.

    Each row includes the date of the run that sent it and its day's impression difference: the ad
    server control total minus the impressions stored at the time of that run.
    """
    warehouse = new_warehouse(spark)
    all_sources = Sources(spark, folder, unpacked_snapshots=True, master_date=RUN_DATE)
    initial_sources = replace(
        all_sources, arrived_before=EARLIER_RUN, stamped_before=first_run
    )
    DailyRun(initial_sources, warehouse, first_run, [RESELLER]).run_ads()
    DailyRun(all_sources, warehouse, second_run, [RESELLER]).run_ads()
    store = ResellerStore(spark, warehouse, RESELLER)
    sent_rows = store.sent_rows.read().join(store.sent(), "transaction_dt")
    return sent_rows.select("run_dt", *EXTRACT_COLUMNS, "impression_difference")
