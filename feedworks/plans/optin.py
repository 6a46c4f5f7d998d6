"""The two opt-in jobs: load customers' rule files, and follow changes of the agency master.

A refresh compares the master with the one that the last run applied, and decides details and list anew for
the agencies that differ. A load also expands its new rules, and folds them into the stored list without
reading the earlier ones.

A run notes the agencies that it is about to touch before it writes their rows, and enters itself in the
ledger of runs last. The next run after a stop, of whichever job, takes back what the stopped one logged and
decides those agencies anew. So no delivery is applied twice, and none in part.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import ERROR, WARNING, as_findings
from feedworks.frames import column_names, empty_frame, union_all
from feedworks.operators import optin, rule_files
from feedworks.operators.listing_periods import PERIOD_SCHEMA
from feedworks.operators.rule_files import FILE_KEY
from feedworks.plans.applied_details import AGENCY_BUCKETS, AppliedDetailsTable
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently, get_shuffle_partitions
from feedworks.sinks.tables import (
    TableChange,
    DatePartitionedTable,
    FindingsLog,
    AppendOnlyTable,
    RunLedger,
    Table,
    write_together,
)
from feedworks.sources import archives
from feedworks.sources.delimited import BAD_MEMBER_LINE_SCHEMA
from feedworks.sources.tables import RULE_SCHEMA

REFRESH_HISTORY_DAYS = 90
CUSTOMER_BUCKETS = 8

HEADER_COLUMNS = ("file_id", "customer_id", "file_name", "load_ts")
_HEADER_SCHEMA = (
    "file_id bigint, customer_id bigint, file_name string, load_ts timestamp_ntz"
)
_EXTRACT_SCHEMA = "customer_id bigint, agency_cd string, vendor_type_cd string, vendor_list string, vendor_count bigint"
_CHANGE_SCHEMA = f"change string, {optin.DETAIL_SCHEMA}"
HISTORY_SCHEMA = f"refresh_dt date, {_CHANGE_SCHEMA}"
# The last completed cycle date, the vendor limit for which the extract is up to date, and the buckets
# containing an agency that exceeds the checked limit.
_RUN_SCHEMA = "cycle_dt date, extract_limit bigint, checked_limit bigint, offending_buckets array<int>"
_LEDGER_SCHEMA = "bundle string, member string, outer_file_flag string, processed_flag string, customer_id bigint"
_ERROR_SCHEMA = "bundle string, member string, line_id bigint, field_no int, error_cd string, message string"


@dataclass(frozen=True)
class OptinSettings:
    """The per-agency vendor limit above which a customer's extract is blocked, and the history retention in days."""

    vendor_limit: int = optin.VENDOR_LIMIT
    history_days: int = REFRESH_HISTORY_DAYS


class OptinRun(NamedTuple):
    """The context of an opt-in job run.

    ``before`` is the previous run's ledger entry. ``unsettled`` holds any agencies left pending by an
    interrupted attempt.
    """

    number: int
    before: Row
    unsettled: DataFrame | None

    @property
    def name(self) -> str:
        """The name that identifies this run's output."""
        return _run_name(self.number)


def _run_name(run_number: int) -> str:
    return f"run-{run_number}"


class OptinStore:
    """The opt-in jobs' tables, stored under ``optin``. Bucket counts cannot change once the tables contain data."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        buckets: int = CUSTOMER_BUCKETS,
        agency_buckets: int = AGENCY_BUCKETS,
    ) -> None:
        root = f"{warehouse}/optin"
        bucket_expr = f"pmod(hash(customer_id), {buckets})"

        def make_table(name: str, schema: str, **partition_by: str) -> Table:
            return Table(spark, f"{root}/{name}", schema, partition_by)

        self.spark = spark
        self.buckets = [(bucket,) for bucket in range(buckets)]
        self.headers = AppendOnlyTable(spark, f"{root}/optin_header", _HEADER_SCHEMA)
        self.rule_log = AppendOnlyTable(spark, f"{root}/optin_details", RULE_SCHEMA)
        self.applied_details = AppliedDetailsTable(
            spark, f"{root}/optin_apply_details", buckets=agency_buckets
        )
        self.applied_masters = AppendOnlyTable(
            spark, f"{root}/applied_masters", optin.LOCATION_SCHEMA
        )
        self.touched_agencies = AppendOnlyTable(
            spark, f"{root}/touched_agencies", "customer_id bigint, agency_cd string"
        )
        self.vendor_list = make_table(
            "agency_vendor_last", optin.LIST_SCHEMA, bucket=bucket_expr
        )
        self.extract = make_table("vendor_extract", _EXTRACT_SCHEMA, bucket=bucket_expr)
        self.periods = make_table("listing_periods", PERIOD_SCHEMA, closed_by="'none'")
        self.prior_periods = AppendOnlyTable(
            spark, f"{root}/prior_periods", PERIOD_SCHEMA
        )
        self.refresh_history = DatePartitionedTable(
            spark, f"{root}/refresh_history", HISTORY_SCHEMA, "refresh_dt"
        )
        self.ledger = AppendOnlyTable(spark, f"{root}/delivery_ledger", _LEDGER_SCHEMA)
        self.file_errors = AppendOnlyTable(spark, f"{root}/file_errors", _ERROR_SCHEMA)
        self.runs = RunLedger(spark, f"{root}/runs", _RUN_SCHEMA)
        self.quarantine = make_table("quarantine", BAD_MEMBER_LINE_SCHEMA)
        self.static_tables = {
            name: make_table(name, f"customer_name string, {column} string")
            for name, column in rule_files.STATIC_TABLES.items()
        }
        self.load_findings = FindingsLog(spark, warehouse, "optin_load")
        self.refresh_findings = FindingsLog(spark, warehouse, "optin_refresh")

    @property
    def state_tables(self) -> list[Table]:
        """The four tables that make up the opt-in state."""
        return [self.headers, self.rule_log, self.applied_details, self.vendor_list]

    def accepted_rules(self) -> DataFrame:
        """Return the rule log, excluding uncommitted rows from an interrupted load."""
        return self.rule_log.read_other_runs(_run_name(self.runs.last() + 1))

    def begin(self, scratch: Scratch) -> OptinRun:
        """Start the next run, rolling back any interrupted attempt's logs so that its deliveries are reprocessed."""
        last_run_number = self.runs.last()
        run_name = _run_name(last_run_number + 1)
        agency_log = self.touched_agencies
        for log in (
            self.headers,
            self.rule_log,
            self.ledger,
            self.file_errors,
            self.load_findings,
        ):
            if log.has_run(run_name):
                log.append(log.read([]), run_name)
        return OptinRun(
            last_run_number + 1,
            self.runs.entry(last_run_number),
            (
                scratch.keep(agency_log.read_run(run_name))
                if agency_log.has_run(run_name)
                else None
            ),
        )

    def finish(
        self,
        run: OptinRun,
        master: DataFrame,
        *changes: TableChange,
        **run_metadata: object,
    ) -> None:
        """Write the final ``changes``, which sync the state with ``master``, and commit the run."""
        write_together(
            *changes, self.applied_masters.appended(optin.places(master), run.name)
        )
        self.runs.finish(run.number, **{"cycle_dt": run.before.cycle_dt} | run_metadata)

    def start_over(self, master: DataFrame, *changes: TableChange) -> None:
        """Overwrite whole tables with external data. If interrupted, rerun this before any other job."""
        with Scratch(self.spark) as scratch:
            self.finish(self.begin(scratch), master, *changes)

    def static_rows(self) -> DataFrame:
        """Union the four static tables into rows of ``table_name``, ``customer_name`` and ``entry``."""
        return union_all(
            table.read()
            .select(F.lit(name), "*")
            .toDF("table_name", "customer_name", "entry")
            for name, table in self.static_tables.items()
        )

    def summary(self) -> DataFrame:
        """Return control totals per state table and customer, for reconciling a migration."""

        def select_metric_inputs(table: Table) -> DataFrame:
            df = table.read()
            vendor_length = (
                F.length("vendor_cd") if "vendor_cd" in df.columns else F.lit(0)
            )
            return df.select(
                F.lit(table.name).alias("table_name"),
                "customer_id",
                "file_id",
                vendor_length.alias("chars"),
            )

        return (
            union_all(map(select_metric_inputs, self.state_tables))
            .groupBy("table_name", "customer_id")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("file_id").alias("file_count"),
                F.max("file_id").alias("max_file_id"),
                F.sum("chars").alias("vendor_chars"),
            )
        )

    def adopt_log(self, rule_log: DataFrame) -> None:
        """Initialize the store from rules that were accepted before it existed."""
        headers = rule_log.select(*HEADER_COLUMNS).distinct()
        placeholder_master = optin.build_placeholder_locations(
            self.applied_details.read()
        )
        self.start_over(
            placeholder_master,
            TableChange(self.headers, headers),
            TableChange(self.rule_log, rule_log),
        )


class ValidationResult(NamedTuple):
    """Rule file validation output: ``verdicts`` with file ids, well-formed ``lines`` and all ``errors``."""

    verdicts: DataFrame
    lines: DataFrame
    errors: DataFrame


def validate_files(
    members: DataFrame,
    static_rows: DataFrame,
    master: DataFrame,
    rule_log: DataFrame,
    scratch: Scratch,
    load_days: DataFrame | None = None,
) -> ValidationResult:
    """Validate the names, headers, rows and references of ``members``, and assign ids to the valid files.

    With ``load_days``, each ``bundle`` is validated against the ``master`` rows for its own ``snapshot_dt``.
    """

    def with_snapshot_date(df: DataFrame) -> DataFrame:
        return df if load_days is None else df.join(load_days, "bundle")

    records = scratch.keep(rule_files.read_records(members))
    lines = rule_files.get_well_formed_lines(records)
    reference_errors = scratch.keep(
        rule_files.reference_errors(with_snapshot_date(lines), static_rows, master)
    )
    file_results = scratch.keep(
        with_snapshot_date(
            rule_files.build_validation_results(members, records, reference_errors)
        )
    )
    errors = rule_files.build_error_report(records, reference_errors, file_results)
    return ValidationResult(
        rule_files.assign_file_ids(file_results, rule_log, scratch), lines, errors
    )


class IngestResult(NamedTuple):
    """Delivery ingestion output: accepted ``rules``, pending ``changes`` to the log tables, and ``findings``."""

    rules: DataFrame
    changes: list[TableChange]
    findings: DataFrame


def find_new_deliveries(bundle_files: DataFrame, store: OptinStore) -> DataFrame:
    """Return the completed deliveries that are not yet in the ledger."""
    processed = (
        store.ledger.read()
        .filter(F.isnull("member"))
        .select(F.col("bundle").alias("file_name"))
    )
    return rule_files.find_completed_deliveries(bundle_files).join(
        processed, "file_name", "left_anti"
    )


def ingest_deliveries(
    deliveries: DataFrame,
    static_rows: DataFrame,
    master_snapshots: DataFrame,
    store: OptinStore,
    run: str,
    scratch: Scratch,
) -> IngestResult:
    """Unpack ``deliveries`` and validate each against the master snapshot for its ``snapshot_dt``."""
    delivery_dates = deliveries.select("file_name", "snapshot_dt")
    unpacked, delivery_dates = run_concurrently(
        store.spark,
        lambda: archives.unpack_zipped_csv(deliveries, scratch=scratch),
        lambda: scratch.keep(delivery_dates),
    )
    members = archives.readable_members(unpacked)
    load_days = delivery_dates.withColumnRenamed("file_name", "bundle")
    existing_rules = store.rule_log.read_other_runs(run)
    file_results, lines, errors = validate_files(
        members, static_rows, master_snapshots, existing_rules, scratch, load_days
    )
    accepted_files = file_results.filter("verdict = 'accepted'").withColumn(
        "load_ts", F.col("snapshot_dt").cast("timestamp_ntz")
    )
    headers = rule_files.with_customer_id(accepted_files, master_snapshots)
    rules = scratch.keep(
        lines.drop("file_name")
        .join(headers, list(FILE_KEY))
        .select(*column_names(RULE_SCHEMA))
    )
    ledger = rule_files.delivery_ledger(
        delivery_dates, members, master_snapshots, processed=True
    )
    rows_by_table = {
        store.headers: headers,
        store.rule_log: rules,
        store.file_errors: errors,
        store.ledger: ledger,
    }
    run_days = load_days.withColumnRenamed("snapshot_dt", "run_dt")
    findings = _delivery_findings(
        *(df.join(run_days, "bundle") for df in (unpacked, ledger, file_results))
    )
    return IngestResult(
        rules,
        [table.appended(df, run) for table, df in rows_by_table.items()],
        findings,
    )


def load_rule_files(
    bundle_files: DataFrame,
    static_rows: DataFrame,
    agency_master: DataFrame,
    store: OptinStore,
    run_date: date,
    settings: OptinSettings = OptinSettings(),
    *,
    write_extract: bool = True,
) -> None:
    """Append the valid files of each new, completed delivery to the rule log, and publish the updated vendor list.

    Only the new rules are expanded, unless the stored details are out of sync with the master.
    """
    master = optin.get_master_as_of(agency_master, run_date)
    with Scratch(store.spark) as scratch:
        run = store.begin(scratch)
        deliveries = find_new_deliveries(bundle_files, store).withColumn(
            "snapshot_dt", F.lit(run_date)
        )
        if (
            store.vendor_list.partitions()
            and run.unsettled is None
            and deliveries.isEmpty()
        ):
            return
        existing_rules = store.accepted_rules()
        ingest_result, master_changes = run_concurrently(
            store.spark,
            lambda: ingest_deliveries(
                deliveries, static_rows, master, store, run.name, scratch
            ),
            lambda: compute_master_changes(existing_rules, master, store, run, scratch),
        )
        update = compute_state_update(
            master_changes,
            ingest_result.rules,
            existing_rules,
            master,
            store,
            run,
            scratch,
        )
        over_limit_agencies = find_offenders(
            store, settings.vendor_limit, update.list_change
        )
        limit_findings = vendor_limit_findings(
            over_limit_agencies.withColumn("run_dt", F.lit(run_date)), settings
        )
        run_concurrently(
            store.spark,
            lambda: store.load_findings.record(
                ingest_result.findings.unionByName(limit_findings), run_date, run.name
            ),
            lambda: write_together(*ingest_result.changes, update.touched),
        )
        _publish(
            update,
            over_limit_agencies,
            master,
            store,
            run,
            settings.vendor_limit,
            write_extract,
        )


def refresh(
    rule_log: DataFrame,
    agency_master: DataFrame,
    store: OptinStore,
    run_date: date,
    settings: OptinSettings = OptinSettings(),
    *,
    write_extract: bool = True,
) -> bool:
    """Sync the applied details, vendor list and extract with the master as of ``run_date``.

    Returns whether anything changed; if not, those three tables are not written.
    """
    master = optin.get_master_as_of(agency_master, run_date)
    purge_refresh_history(store.refresh_history, run_date, settings)

    def record_limit_findings(over_limit_agencies: DataFrame) -> None:
        store.refresh_findings.record(
            vendor_limit_findings(
                over_limit_agencies.withColumn("run_dt", F.lit(run_date)), settings
            ),
            run_date,
        )

    with Scratch(store.spark) as scratch:
        run = store.begin(scratch)
        master_changes = compute_master_changes(rule_log, master, store, run, scratch)
        if master_changes is None:
            record_limit_findings(find_offenders(store, settings.vendor_limit))
            return False
        update, _ = run_concurrently(
            store.spark,
            lambda: compute_state_update(
                master_changes, None, rule_log, master, store, run, scratch
            ),
            lambda: record_master_changes(
                master_changes.withColumn("refresh_dt", F.lit(run_date)),
                [run_date],
                store,
            ),
        )
        over_limit_agencies = find_offenders(
            store, settings.vendor_limit, update.list_change
        )
        run_concurrently(
            store.spark,
            lambda: record_limit_findings(over_limit_agencies),
            update.touched.write,
        )
        _publish(
            update,
            over_limit_agencies,
            master,
            store,
            run,
            settings.vendor_limit,
            write_extract,
        )
    return True


def compute_master_changes(
    rule_log: DataFrame,
    master: DataFrame,
    store: OptinStore,
    run: OptinRun,
    scratch: Scratch,
) -> DataFrame | None:
    """Return the changes that sync the stored details with ``master``, or None if there is nothing to do.

    See ``optin.compute_detail_changes`` for the format.
    """
    changed_agencies = optin.find_changed_agencies(
        store.applied_masters.read_run(_run_name(run.number - 1)), master
    )
    agencies = scratch.keep(_with_pending_agencies(changed_agencies, run))
    if agencies.isEmpty():
        return None
    changes = scratch.keep(
        optin.compute_detail_changes(
            store.applied_details.of_agencies(agencies), rule_log, master, agencies
        )
    )
    return None if run.unsettled is None and changes.isEmpty() else changes


def _with_pending_agencies(df: DataFrame, run: OptinRun) -> DataFrame:
    agencies = df.select(*optin.AGENCY_KEY)
    return (
        agencies if run.unsettled is None else agencies.union(run.unsettled)
    ).distinct()


class StateUpdate(NamedTuple):
    """Pending writes to the ``touched`` agency log, applied details and vendor list, plus the full updated list."""

    touched: TableChange
    detail_change: TableChange
    list_change: TableChange
    vendor_list: DataFrame


def compute_state_update(
    master_changes: DataFrame | None,
    new_rules: DataFrame | None,
    rule_log: DataFrame,
    master: DataFrame,
    store: OptinStore,
    run: OptinRun,
    scratch: Scratch,
) -> StateUpdate:
    """Build the update that applies ``master_changes`` and then ``new_rules``, which are not yet in ``rule_log``."""
    changes = (
        empty_frame(store.spark, _CHANGE_SCHEMA)
        if master_changes is None
        else master_changes
    )
    new_details = (
        None
        if new_rules is None
        else scratch.keep(optin.expand_rules(new_rules, master))
    )
    if new_details is not None:
        changes = changes.unionByName(new_details.withColumn("change", F.lit("add")))
    deletes, inserts = (
        changes.filter(F.col("change") == change_type)
        for change_type in ("delete", "add")
    )
    affected_agencies = _with_pending_agencies(changes, run)

    def build_list_change() -> TableChange:
        buckets = store.vendor_list.partitions_of(affected_agencies)
        vendor_rows = store.vendor_list.read(buckets)
        if master_changes is not None:
            vendor_rows = optin.recompute_vendor_list(
                vendor_rows,
                rule_log,
                master,
                _with_pending_agencies(master_changes, run),
            )
        return TableChange(
            store.vendor_list,
            scratch.keep(
                vendor_rows
                if new_details is None
                else optin.merge_new_details(vendor_rows, new_details)
            ),
            buckets,
        )

    detail_change, list_change = run_concurrently(
        store.spark,
        lambda: store.applied_details.changed(deletes, inserts, run.number),
        build_list_change,
    )
    full_vendor_list = list_change.rows.unionByName(
        store.vendor_list.read(set(store.buckets) - set(list_change.partitions))
    )
    return StateUpdate(
        store.touched_agencies.appended(affected_agencies, run.name),
        detail_change,
        list_change,
        full_vendor_list,
    )


def find_offenders(
    store: OptinStore, vendor_limit: int, change: TableChange | None = None
) -> DataFrame:
    """Return the agencies that exceed ``vendor_limit`` in the stored list, taking any pending ``change`` into account.

    If the last run recorded which buckets exceed this limit, all other stored buckets are pruned from the read.
    """
    last_run = store.runs.entry(store.runs.last())
    buckets = set(
        zip(last_run.offending_buckets)
        if last_run.checked_limit == vendor_limit
        else store.buckets
    )
    if change is None:
        return optin.find_over_limit_agencies(
            store.vendor_list.read(buckets), vendor_limit
        )
    return optin.find_over_limit_agencies(
        change.rows.unionByName(
            store.vendor_list.read(buckets - set(change.partitions))
        ),
        vendor_limit,
    )


def _publish(
    update: StateUpdate,
    over_limit_agencies: DataFrame,
    master: DataFrame,
    store: OptinStore,
    run: OptinRun,
    vendor_limit: int,
    write_extract: bool,
) -> None:
    """Write the state update and optionally the extract, then commit the run.

    Customers blocked by ``vendor_limit`` retain their previous extract. If the extract was already up to date
    for this limit, only the affected buckets are written.
    """
    changes = [update.detail_change, update.list_change]
    if write_extract:
        is_current = run.before.extract_limit == vendor_limit and run.unsettled is None
        vendor_rows = update.list_change.rows if is_current else update.vendor_list
        buckets = update.list_change.partitions if is_current else store.buckets
        retained_extract = store.extract.read(buckets).join(
            over_limit_agencies, "customer_id", "left_semi"
        )
        changes.append(
            TableChange(
                store.extract,
                optin.vendor_extract(vendor_rows, vendor_limit).unionByName(
                    retained_extract
                ),
                buckets,
            )
        )
    over_limit_buckets = [
        bucket for (bucket,) in store.vendor_list.partitions_of(over_limit_agencies)
    ]
    extract_limit = vendor_limit if write_extract else None
    store.finish(
        run,
        master,
        *changes,
        extract_limit=extract_limit,
        checked_limit=vendor_limit,
        offending_buckets=over_limit_buckets,
    )


def rebuild_state(rule_log: DataFrame, master: DataFrame, store: OptinStore) -> None:
    """Rebuild the applied details and vendor list from the full rule log and one master snapshot."""
    store.start_over(
        master,
        TableChange(store.applied_details, optin.expand_rules(rule_log, master)),
        TableChange(store.vendor_list, optin.build_vendor_list(rule_log, master)),
    )


def publish_extract(
    vendor_list: DataFrame, store: OptinStore, *, enabled: bool = True
) -> DataFrame:
    """Return the outbound extract of ``vendor_list``, writing it to the store if ``enabled``."""
    extract = optin.vendor_extract(vendor_list)
    if not enabled:
        return extract
    store.extract.replace(extract)
    return store.extract.read()


def record_master_changes(
    master_changes: DataFrame, days: Collection[date], store: OptinStore
) -> None:
    """Merge ``master_changes`` into the refresh history without duplicates. Each ``refresh_dt`` must be in ``days``."""
    merged_history = (
        store.refresh_history.read_days(days).unionByName(master_changes).distinct()
    )
    # A single day's rows do not need repartitioning by date.
    store.refresh_history.replace(
        merged_history,
        partitions=[],
        tasks=get_shuffle_partitions(store.spark) if len(days) == 1 else None,
    )


def purge_refresh_history(
    history: DatePartitionedTable, run_date: date, settings: OptinSettings
) -> None:
    """Delete refresh history rows older than the retention period."""
    cutoff = run_date - timedelta(settings.history_days)
    if any(day < cutoff for day in history.days()):
        history.delete(F.col("refresh_dt") < cutoff)


def _delivery_findings(
    unpacked: DataFrame, ledger: DataFrame, file_results: DataFrame
) -> DataFrame:
    """Return findings for deliveries and their files, each with the ``run_dt`` on which the delivery was ingested."""
    unknown_customer_findings = as_findings(
        ledger.filter(F.isnull("member") & (F.col("customer_id") == 0)),
        "unknown_customer",
        WARNING,
        subject=F.col("bundle"),
        detail="the agency master has no customer of this name",
        keep=["run_dt"],
    )
    rejected_file_findings = as_findings(
        file_results.filter(F.col("verdict") != "accepted"),
        "rejected_rule_file",
        ERROR,
        subject=archives.member_path(),
        detail=F.col("verdict"),
        occurrences=F.greatest("error_count", F.lit(1)),
        keep=["run_dt"],
    )
    return union_all(
        [
            archives.unreadable_archives(unpacked, keep=["run_dt"]),
            unknown_customer_findings,
            rejected_file_findings,
        ]
    )


def vendor_limit_findings(
    over_limit_agencies: DataFrame, settings: OptinSettings
) -> DataFrame:
    """Return one error per agency and ``run_dt`` on which it exceeds the vendor limit."""
    return as_findings(
        over_limit_agencies,
        "too_many_vendors",
        ERROR,
        subject=F.format_string("customer %d, agency %s", "customer_id", "agency_cd"),
        detail=f"more than {settings.vendor_limit} vendors block the customer's extract",
        occurrences=F.col("vendor_count"),
        keep=["run_dt"],
    )
