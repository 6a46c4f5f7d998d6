"""The reseller extract: a validated, audited daily file of impressions by agency and campaign."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import ERROR, WARNING, as_findings
from feedworks.frames import date_range, values_frame
from feedworks.operators import optin, reseller
from feedworks.operators.audit import get_latest_audit
from feedworks.operators.dimensions import CAMPAIGN, INSERTION_ORDER
from feedworks.operators.history import filter_numeric_id_campaigns
from feedworks.operators.ordering import collect_distinct_dates, scalar_max
from feedworks.plans.dimension_load import HistoryStore
from feedworks.plans.event_load import FactStore
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.extracts import write_extracts
from feedworks.sinks.tables import (
    DatePartitionedTable,
    FindingsLog,
    AppendOnlyTable,
    RunLedger,
    Table,
)
from feedworks.sources.tables import read_staged, read_table

_AUDIT_SCHEMA = """
    reseller_name string, job_run_ts timestamp_ntz, file_name string, row_count bigint,
    impressions bigint, clicks bigint"""
_SENT_SCHEMA = "transaction_dt date, run_dt date, impression_difference bigint"
_CAMPAIGN_SCHEMA = """
    insertion_order_name string, owning_advertiser_cd string, reseller_name string, campaign_id bigint,
    campaign_name string"""
_EXTRACT_SCHEMA = """
    transaction_dt date, pcc string, campaign_id bigint, campaign_name string, insertion_order_name string,
    owning_advertiser_cd string, agency_name string, country_cd string, impressions bigint, clicks bigint,
    file_name string"""


@dataclass(frozen=True)
class ResellerInputs:
    """Inputs to the extract: the daily fact table, two dimension histories and two agency sources.

    Agency attributes come from the master as of ``master_date``, defaulting to the latest snapshot on or before
    the run date. With a ``load_audit``, a date counts as loaded only if its latest audit row shows loaded rows.
    """

    fact: DataFrame
    order_history: DataFrame
    campaign_history: DataFrame
    agency_master: DataFrame
    profiles: DataFrame
    master_date: date | None = None
    load_audit: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        input_dir: str,
        fact: DataFrame,
        master_date: date | None = None,
    ) -> ResellerInputs:
        """Read all inputs except ``fact`` from the tables in ``input_dir``."""
        tables = (
            read_table(spark, input_dir, name)
            for name in ("order_history", "campaign_history", "agency_master")
        )
        return cls(
            fact,
            *tables,
            reseller.parse_agency_profiles(read_staged(spark, input_dir, "profiles")),
            master_date,
        )

    @classmethod
    def from_warehouse(
        cls,
        spark: SparkSession,
        input_dir: str,
        warehouse: str,
        master_date: date | None = None,
    ) -> ResellerInputs:
        """Read the event and dimension load outputs from the warehouse, and the agency sources from ``input_dir``."""
        fact_store = FactStore(spark, warehouse)
        history_store = HistoryStore(spark, warehouse)
        return cls(
            fact_store.read_fact(),
            history_store.tables[INSERTION_ORDER].read(),
            filter_numeric_id_campaigns(history_store.tables[CAMPAIGN].read()),
            read_table(spark, input_dir, "agency_master"),
            reseller.parse_agency_profiles(read_staged(spark, input_dir, "profiles")),
            master_date,
            fact_store.audit.read().filter(F.col("load_id") <= fact_store.loads.last()),
        )

    def audited_days(self) -> DataFrame | None:
        """Return the dates with loaded rows, each with its ``impression_difference`` from the ad servers' count."""
        if self.load_audit is None:
            return None
        nonempty_loads = get_latest_audit(self.load_audit).filter(
            "target_rows_loaded_count > 0"
        )
        return nonempty_loads.selectExpr(
            "transaction_dt",
            "outside_impression_count - target_impression_count AS impression_difference",
        )

    def directory(self, run_date: date) -> DataFrame:
        """Return a lookup with one name and country per agency."""
        snapshots_to_date = self.agency_master.filter(F.col("snapshot_dt") <= run_date)
        master = optin.get_master_as_of(
            self.agency_master,
            self.master_date or scalar_max(snapshots_to_date, "snapshot_dt"),
        )
        return reseller.build_agency_directory(master, self.profiles)


class ExtractRecords:
    """Tables shared by all resellers: the ``audit``, whose expired rows are purged, and the ``findings``."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        root = f"{warehouse}/resellers"
        self.spark = spark
        self.audit = AppendOnlyTable(spark, f"{root}/extract_audit", _AUDIT_SCHEMA)
        self.findings = FindingsLog(spark, warehouse, "reseller_extract")


class ResellerStore(ExtractRecords):
    """One reseller's tables and outbox, under ``resellers`` in the warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str, reseller_name: str) -> None:
        super().__init__(spark, warehouse)
        # The checksum avoids collisions between names that differ only in case or punctuation.
        self.slug = f"{re.sub('[^a-z0-9]+', '-', reseller_name.lower())}-{zlib.crc32(reseller_name.encode()):08x}"
        root = f"{warehouse}/resellers/{self.slug}"
        self.reseller_name = reseller_name
        self.campaigns = Table(spark, f"{root}/campaigns", _CAMPAIGN_SCHEMA)
        self.sent_rows = DatePartitionedTable(
            spark, f"{root}/sent_rows", _EXTRACT_SCHEMA, "transaction_dt"
        )
        self.sent_days = RunLedger(spark, f"{root}/sent_days", _SENT_SCHEMA)
        self.outbox = f"{root}/outbox"

    def refill_campaigns(
        self, order_history: DataFrame, campaign_history: DataFrame
    ) -> DataFrame:
        """Overwrite the staging table with the reseller's current campaigns, and return its contents."""
        self.campaigns.replace(
            reseller.get_reseller_campaigns(
                order_history, campaign_history, self.reseller_name
            )
        )
        return self.campaigns.read()

    def sent(self) -> DataFrame:
        """Return the dates already sent to the reseller, with their ``run_dt`` and ``impression_difference``."""
        return self.sent_days.read_other_runs(str(self.sent_days.last() + 1))

    def record_extracts(
        self,
        extract_rows: DataFrame,
        run_date: date,
        audited_days: DataFrame | None = None,
    ) -> None:
        """Append audit entries for ``extract_rows`` and purge expired ones, then mark the extract dates as sent."""
        run_number = self.sent_days.last() + 1
        days = extract_rows.select("transaction_dt").distinct()
        self.audit.append(
            reseller.build_audit_entries(extract_rows, self.reseller_name),
            f"{self.slug}-{run_number}",
        )
        self.audit.delete(reseller.is_expired_audit(run_date))
        if audited_days is None:
            days = days.withColumn("impression_difference", F.lit(None))
        else:
            days = days.join(audited_days, "transaction_dt")
        self.sent_days.append(
            days.withColumn("run_dt", F.lit(run_date)), str(run_number)
        )


def send_extracts(
    inputs: ResellerInputs,
    store: ResellerStore,
    run_date: date,
    since: date | None = None,
    *,
    all_loaded: bool = False,
) -> None:
    """Send the extract for ``run_date``, or backfill all run dates from ``since`` through ``run_date``.

    Each extract covers the date two days before its run date. With ``all_loaded``, all other loaded dates in
    the load audit are sent as well. A date that is not loaded, or has no rows for the reseller, is skipped and
    reported. A stale agency source only produces a warning. Dates are marked as sent in the final step, and
    are never resent after that.
    """
    first_run_date = since or run_date
    audited_days = inputs.audited_days()
    offsets = range((run_date - first_run_date).days + 1)
    due_dates = {
        first_run_date + timedelta(offset - reseller.EXTRACT_DELAY_DAYS)
        for offset in offsets
    }
    loaded_dates = (
        due_dates
        if audited_days is None
        else collect_distinct_dates(audited_days, "transaction_dt")
    )
    unsent_dates = (
        due_dates | loaded_dates if all_loaded else due_dates
    ) - collect_distinct_dates(store.sent(), "transaction_dt")
    unsent_dates_df = values_frame(
        store.spark, sorted(unsent_dates), "transaction_dt", "date"
    )
    run_dates_df = date_range(store.spark, first_run_date, run_date, "run_dt")
    fact = inputs.fact.filter(
        F.col("transaction_dt").isin(sorted(unsent_dates & loaded_dates))
    )
    with Scratch(store.spark) as scratch:
        agency_totals, campaigns = run_concurrently(
            store.spark,
            lambda: scratch.keep(reseller.aggregate_agency_totals(fact)),
            lambda: store.refill_campaigns(
                inputs.order_history, inputs.campaign_history
            ),
        )
        reseller_totals = reseller.build_reseller_totals(agency_totals, campaigns)
        extract_rows = scratch.keep(
            reseller.extract_rows(reseller_totals, inputs.directory(run_date))
        )
        gate_results = reseller.extract_gates(unsent_dates_df, agency_totals, campaigns)
        freshness = reseller.check_agency_source_freshness(
            inputs.agency_master, inputs.profiles, run_dates_df
        )
        run_concurrently(
            store.spark,
            lambda: write_extracts(extract_rows, store.outbox, delimiter="|"),
            lambda: store.sent_rows.replace_days(extract_rows),
            lambda: store.findings.record(
                _build_findings(gate_results, freshness, store),
                run_date,
                f"{store.slug}-{run_date}",
            ),
        )
        store.record_extracts(extract_rows, run_date, audited_days)


def _build_findings(
    gate_results: DataFrame, freshness: DataFrame, store: ResellerStore
) -> DataFrame:
    skipped_date_findings = as_findings(
        gate_results.filter(F.col("verdict") != "send"),
        F.col("verdict"),
        ERROR,
        subject=F.col("transaction_dt"),
        detail=f"no extract was sent to {store.reseller_name}",
    )
    stale_source_findings = as_findings(
        freshness.filter(F.col("status") == "warning"),
        "stale_agency_source",
        WARNING,
        subject=F.col("source_name"),
        detail=F.concat(F.lit("no recent rows on "), F.col("run_dt").cast("string")),
    )
    return skipped_date_findings.unionByName(stale_source_findings)
