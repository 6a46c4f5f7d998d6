"""Orchestrate the six daily jobs and combine their findings into one report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import ERROR, FINDING_SCHEMA, WARNING, as_findings
from feedworks.frames import empty_frame, union_all, values_frame
from feedworks.operators.optin import get_master_as_of
from feedworks.operators.rule_files import parse_static_files
from feedworks.operators.shopping import ShoppingLookups
from feedworks.operators.snapshots import parse_bundle_names
from feedworks.plans import optin
from feedworks.plans.dimension_load import (
    HistoryStore,
    load_dimensions,
    load_unpacked_dimensions,
)
from feedworks.plans.event_load import EventInputs, FactStore, load_events
from feedworks.plans.priming import lookup_table
from feedworks.plans.reseller_extract import (
    ResellerInputs,
    ResellerStore,
    send_extracts,
)
from feedworks.plans.shopping_feed import ShoppingStore, publish_days
from feedworks.session import run_concurrently
from feedworks.sinks.tables import FindingsLog
from feedworks.sources.feeds import AvroFeeds
from feedworks.sources.files import read_bundle_folder, read_landing_folder
from feedworks.sources.tables import read_staged, read_table

JOBS = (
    "event_load",
    "dimension_load",
    "optin_load",
    "optin_refresh",
    "reseller_extract",
    "shopping_feed",
)


class JobFailedError(RuntimeError):
    """Raised when a daily job fails. The error is also recorded in the job's findings."""


@dataclass(frozen=True)
class Sources:
    """Job input locations: the tables in ``folder``, or a ``landing`` or ``inbox`` folder for deliveries.

    With ``unpacked_snapshots``, snapshots are read from staged files instead of archives. The last three fields
    replay an earlier run: they exclude later event deliveries and unpacked snapshots, and pin the agency master date.
    """

    spark: SparkSession
    folder: str
    landing: str | None = None
    inbox: str | None = None
    unpacked_snapshots: bool = False
    arrived_before: datetime | None = None
    stamped_before: date | None = None
    master_date: date | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.folder, name)

    def landing_files(self) -> DataFrame:
        """Read the manifest and lookup files."""
        return (
            read_landing_folder(self.spark, self.landing)
            if self.landing
            else self.table("landing_files")
        )

    def bundle_files(self) -> DataFrame:
        """Read the archives and their marker files."""
        return (
            read_bundle_folder(self.spark, self.inbox)
            if self.inbox
            else self.table("bundle_files")
        )

    def events(self) -> EventInputs:
        """Return the inputs for the event load."""
        reports = read_staged(self.spark, self.folder, "report")
        if self.landing:
            feeds = AvroFeeds(self.spark, self.landing)
            inputs = EventInputs(
                self.landing_files(), feeds, self.table("placements"), reports
            )
        else:
            inputs = EventInputs.from_tables(self.spark, self.folder, reports)
        return inputs.as_of(self.arrived_before) if self.arrived_before else inputs

    def load_dimensions(self, store: HistoryStore, run_date: date) -> None:
        """Run the dimension load on the packed or unpacked snapshots."""
        if not self.unpacked_snapshots:
            return load_dimensions(self.bundle_files(), store, run_date)
        members = read_staged(self.spark, self.folder, "snapshot")
        if self.stamped_before:
            is_before_cutoff = F.col("snapshot_dt") < self.stamped_before
            members = (
                parse_bundle_names(members)
                .filter(is_before_cutoff)
                .select(members.columns)
            )
        return load_unpacked_dimensions(members, store, run_date)

    def optin_store(self, warehouse: str) -> optin.OptinStore:
        """Return the warehouse's opt-in store, bootstrapping it from the input rule log on first use."""
        store = optin.OptinStore(self.spark, warehouse)
        if not store.runs.last():
            store.adopt_log(self.table("optin_rules"))
        return store

    def delivered_master(self, run_date: date) -> DataFrame:
        """The agency master, once it holds the run date. Without it every file would fail and every list empty."""
        agency_master = self.table("agency_master")
        if get_master_as_of(agency_master, run_date).isEmpty():
            raise LookupError(f"The agency master has no rows for {run_date} yet.")
        return agency_master

    def static_rows(self, store: optin.OptinStore) -> DataFrame:
        """Read each customer's allowed values from the static tables if loaded, otherwise from the source files."""
        if all(table.is_written() for table in store.static_tables.values()):
            return store.static_rows()
        return parse_static_files(read_staged(self.spark, self.folder, "static")).rows

    def shopping_lookups(self, warehouse: str) -> ShoppingLookups:
        """Read each shopping lookup from its table if onboarded, otherwise from its source file."""
        file_lookups = ShoppingLookups.from_landing(self.landing_files())
        tables = (
            lookup_table(self.spark, warehouse, field.name)
            for field in fields(file_lookups)
        )
        return replace(
            file_lookups,
            **{table.name: table.read() for table in tables if table.is_written()},
        )


class DailyRun:
    """Orchestrates the jobs for one run date. Jobs that share no tables run concurrently.

    A finding is recorded for each failed job and for each downstream job skipped as a result.
    The remaining jobs finish before ``JobFailedError`` is raised. An interrupted run is safe to rerun.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: str,
        run_date: date,
        resellers: Sequence[str],
        since: date | None = None,
        settings: optin.OptinSettings = optin.OptinSettings(),
    ) -> None:
        """``since`` is the first run date for which a missing reseller extract is reported."""
        self.spark = sources.spark
        self.sources = sources
        self.warehouse = warehouse
        self.run_date = run_date
        self.resellers = resellers
        self.since = since
        self.settings = settings
        self._failures: dict[str, Exception] = {}

    def run_all(self) -> None:
        """Run all six jobs."""
        self._run(
            self._ads,
            self._opt_ins,
            lambda: self._job("shopping_feed", self._publish_shopping),
        )

    def run_ads(self) -> None:
        """Load events and dimensions, then send reseller extracts for every loaded date not yet sent."""
        self._run(self._ads)

    def _run(self, *pipelines: Callable[[], None]) -> None:
        self._failures = {}
        run_concurrently(self.spark, *pipelines)
        for name, error in self._failures.items():
            raise JobFailedError(f"{name} failed. {_format_error(error)}") from error

    def _job(
        self, name: str, job_fn: Callable[[], object], after: Sequence[str] = ()
    ) -> None:
        log = FindingsLog(self.spark, self.warehouse, name)
        run_id = f"failure-{self.run_date}"

        def record_error(check: str, detail: str) -> None:
            job_df = values_frame(self.spark, [name], "job", "string")
            log.record(
                as_findings(job_df, check, ERROR, subject=F.col("job"), detail=detail),
                self.run_date,
                run_id,
            )

        if failed_upstream := [job for job in after if job in self._failures]:
            record_error(
                "job_skipped",
                f"it depends on {' and '.join(failed_upstream)}, which failed",
            )
            return
        try:
            job_fn()
        except Exception as error:
            self._failures[name] = error
            record_error("job_failed", _format_error(error))
        else:
            if log.has_run(run_id):
                log.record(
                    empty_frame(self.spark, FINDING_SCHEMA), self.run_date, run_id
                )

    def _ads(self) -> None:
        facts = FactStore(self.spark, self.warehouse)
        dimensions = HistoryStore(self.spark, self.warehouse)
        run_concurrently(
            self.spark,
            lambda: self._job(
                "event_load",
                lambda: load_events(self.sources.events(), facts, self.run_date),
            ),
            lambda: self._job(
                "dimension_load",
                lambda: self.sources.load_dimensions(dimensions, self.run_date),
            ),
        )
        self._job(
            "reseller_extract",
            self._send_extracts,
            after=["event_load", "dimension_load"],
        )

    def _send_extracts(self) -> None:
        inputs = ResellerInputs.from_warehouse(
            self.spark, self.sources.folder, self.warehouse, self.sources.master_date
        )
        for reseller in self.resellers:
            store = ResellerStore(self.spark, self.warehouse, reseller)
            send_extracts(inputs, store, self.run_date, self.since, all_loaded=True)

    def _opt_ins(self) -> None:
        # Refresh first so that the refresh history reflects agency master changes rather than new rules.
        self._job("optin_refresh", self._refresh_opt_ins)
        self._job("optin_load", self._load_rule_files, after=["optin_refresh"])

    def _refresh_opt_ins(self) -> None:
        master = self.sources.delivered_master(self.run_date)
        store = self.sources.optin_store(self.warehouse)
        optin.refresh(
            store.accepted_rules(), master, store, self.run_date, self.settings
        )

    def _load_rule_files(self) -> None:
        sources = self.sources
        store = self.sources.optin_store(self.warehouse)
        inputs = (
            sources.bundle_files(),
            sources.static_rows(store),
            sources.table("agency_master"),
        )
        optin.load_rule_files(*inputs, store, self.run_date, self.settings)

    def _publish_shopping(self) -> None:
        tables = map(self.sources.table, ("shop_requests", "shop_responses"))
        lookups = self.sources.shopping_lookups(self.warehouse)
        store = ShoppingStore(self.spark, self.warehouse)
        publish_days(*tables, lookups, store, self.run_date)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]


def build_findings_report(
    spark: SparkSession, warehouse: str, run_date: date
) -> DataFrame:
    """Return all warnings and errors recorded by the daily jobs for ``run_date``."""
    findings = union_all(FindingsLog(spark, warehouse, job).read() for job in JOBS)
    return findings.filter(
        (F.col("run_dt") == run_date) & F.col("severity").isin(ERROR, WARNING)
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return subject and occurrence counts and an example subject per job and check, with errors first."""
    summary = findings.groupBy("severity", "job", "check_name").agg(
        F.count("*").alias("subjects"),
        F.sum("occurrences").alias("occurrences"),
        F.min("subject").alias("example"),
    )
    return summary.orderBy("severity", "job", "check_name")
