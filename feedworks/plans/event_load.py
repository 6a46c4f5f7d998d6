"""Load hourly ad events and labels into the audited daily fact table.

Late and resent files supersede earlier ones, so each day is always fully rebuilt and never appended to.
A load writes the archive, fact and audit tables in that order, then the reconciliation, day control and
manifest ledger, and finally commits to the load ledger. Until that commit, a retry reuses the same load
number and overwrites the failed attempt's output. Only the days being loaded are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import date_range, union_all, values_frame
from feedworks.functions.text import to_yn_flag
from feedworks.functions.times import at_time, timestamp_literal
from feedworks.operators import audit, facts, manifests, quality
from feedworks.operators.joins import fits_broadcast, upsert
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans import event_findings
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently, get_shuffle_partitions
from feedworks.sinks.tables import (
    DatePartitionedTable,
    FindingsLog,
    AppendOnlyTable,
    Partition,
    RunLedger,
    Table,
)
from feedworks.sources.feeds import EVENTS, LABELS, FeedSource, TableFeeds
from feedworks.sources.lookups import read_lookup
from feedworks.sources.tables import SCHEMAS, read_table

# Longer backfills are split into batches to limit the number of files each load has to plan for.
DAYS_PER_LOAD = 31
# Partition manifests by day. Manifests with an invalid name have no date and go to the 'none' partition.
MANIFEST_DAY_PARTITIONING = {"day": "coalesce(string(transaction_dt), 'none')"}

_RECONCILIATION_SCHEMA = """
    load_dt date, report_dt date, days_back int, compared_dt date, outside_impressions bigint,
    loaded_impressions bigint, difference bigint, has_audit boolean, status string"""
_QUARANTINE_COLUMNS = "delivery_dt date, fault string, missing_column string"
_LEDGER_SCHEMA = """
    manifest_name string, feed string, transaction_dt date, transaction_hour int, stamp bigint,
    duplicate_manifest_ind string, processed_flag string, processed_by bigint"""
_CONTROL_SCHEMA = "transaction_dt date, processed_flag string, historical_file_flag string, load_ts timestamp_ntz"
_AUDIT_SCHEMA = (
    "dataset_name string, table_name string, load_id bigint, load_ts timestamp_ntz, transaction_dt date, "
    + ", ".join(f"{name} bigint" for name in audit.AUDIT_METRICS)
)


class Deliveries(NamedTuple):
    """Rows from the selected data files, each tagged with the ``delivery_dt`` of the manifest listing its file."""

    events: DataFrame
    labels: DataFrame


@dataclass(frozen=True)
class EventInputs:
    """Inputs to the event load. Without ``reports``, every day's control total is 0."""

    landing: DataFrame
    feeds: FeedSource
    placements: DataFrame
    reports: DataFrame | None = None
    cutoff: datetime | None = None
    added_actions: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, folder: str, reports: DataFrame | None = None
    ) -> EventInputs:
        """Read the landing store, feeds and placements from the input tables in ``folder``."""
        feeds = TableFeeds(
            read_table(spark, folder, "ad_events"),
            read_table(spark, folder, "auction_labels"),
        )
        return cls(
            read_table(spark, folder, "landing_files"),
            feeds,
            read_table(spark, folder, "placements"),
            reports,
        )

    def as_of(self, cutoff: datetime) -> EventInputs:
        """Return a copy that excludes deliveries that arrived at or after ``cutoff``."""
        return replace(
            self, landing=manifests.arrived_before(self.landing, cutoff), cutoff=cutoff
        )

    def with_additions(self, store: FactStore) -> EventInputs:
        """Return a copy that includes the placements and page actions manually added to ``store``.

        An added placement applies until its ID appears in the placements table. An added action overrides all
        other actions for its page.
        """
        if not store.added_placements.partitions():
            return self
        placements = store.added_placements.read().join(
            self.placements, "placement_id", "left_anti"
        )
        actions = (
            store.added_actions.read()
            .groupBy("page_cd")
            .agg(F.expr("max_by(action_cd, update_no) AS action_cd"))
        )
        return replace(
            self,
            placements=self.placements.unionByName(placements),
            added_actions=actions,
        )

    def data_files(self, parsed_manifests: DataFrame) -> DataFrame:
        """Return the data files listed in ``parsed_manifests`` (see ``manifests.data_files``)."""
        landing = self.feeds.with_data_files(
            self.landing, manifests.explode_file_paths(parsed_manifests)
        )
        return manifests.data_files(
            parsed_manifests,
            manifests.arrived_before(landing, self.cutoff) if self.cutoff else landing,
        )

    def deliveries(
        self, files: DataFrame, scratch: Scratch | None = None
    ) -> Deliveries:
        """Read the ``files`` returned by ``manifests.select_input_files``.

        The file list is broadcast when small enough, to avoid shuffling the feeds.
        """
        event_files, label_files = (
            files.filter(F.col("feed") == feed.name).drop("feed")
            for feed in (EVENTS, LABELS)
        )
        can_broadcast, events, labels = run_concurrently(
            files.sparkSession,
            lambda: fits_broadcast(files),
            lambda: self.feeds.read(EVENTS, event_files, scratch),
            lambda: self.feeds.read(LABELS, label_files, scratch),
        )
        if can_broadcast:
            event_files, label_files = F.broadcast(event_files), F.broadcast(
                label_files
            )
        return Deliveries(
            events.join(event_files, "file_path"), labels.join(label_files, "file_path")
        )

    def standardize(self, aggregated_rows: DataFrame) -> DataFrame:
        """Standardize aggregated rows using the landing store's page actions and any added overrides."""
        actions = read_lookup(self.landing, "page_actions")
        if self.added_actions is not None:
            actions = upsert(actions, self.added_actions, ["page_cd"])
        return facts.standardize(aggregated_rows, actions)

    def auctions_of(
        self, files: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Build labelled auctions from the ``files`` returned by ``manifests.select_input_files``."""
        return facts.enrich_auctions_by_delivery(
            *self.deliveries(files, scratch), self.placements
        )

    def fact_of(self, files: DataFrame, scratch: Scratch | None = None) -> DataFrame:
        """Build fact rows from the ``files`` returned by ``manifests.select_input_files``, without storing them."""
        return self.standardize(
            facts.aggregate_to_fact_grain(self.auctions_of(files, scratch))
        )

    def due_files(self) -> DataFrame:
        """Return the input files for every day except the latest (see ``manifests.select_input_files``)."""
        parsed_manifests = manifests.parse_manifests(self.landing)
        return manifests.select_input_files(
            self.data_files(parsed_manifests.filter(manifests.is_due(parsed_manifests)))
        )


class LoadRun(NamedTuple):
    """A single load or update of the fact table. Retries share the same ``name`` and ``number``."""

    name: str
    run_date: date
    number: int = 0

    @property
    def load_ts(self) -> Column:
        """The scheduled start time. Jobs never read the system clock, so retries write identical rows."""
        return timestamp_literal(datetime.combine(self.run_date, manifests.RUN_TIME))


class FactStore:
    """The warehouse tables maintained by the event load under ``events``."""

    DATASET = "events"
    FACT = "daily_fact"

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        root = f"{warehouse}/{self.DATASET}"
        fact_schema = f"{facts.FACT_SCHEMA}, load_dt date, load_name string"
        archive_schema = (
            f"{facts.FACT_SCHEMA}, original_load_dt date, load_ts timestamp_ntz"
        )
        self.spark = spark
        self.fact = DatePartitionedTable(
            spark, f"{root}/{self.FACT}", fact_schema, "transaction_dt"
        )
        archive_partitioning = {
            "load_name": "'priming'",
            "transaction_dt": "transaction_dt",
        }
        self.archive = Table(
            spark, f"{root}/fact_archive", archive_schema, archive_partitioning
        )
        self.audit = AppendOnlyTable(spark, f"{root}/load_audit", _AUDIT_SCHEMA)
        self.reconciliation = AppendOnlyTable(
            spark, f"{root}/reconciliation", _RECONCILIATION_SCHEMA
        )
        self.day_control = DatePartitionedTable(
            spark, f"{root}/day_control", _CONTROL_SCHEMA, "transaction_dt"
        )
        self.ledger = Table(
            spark,
            f"{root}/manifest_ledger",
            _LEDGER_SCHEMA,
            MANIFEST_DAY_PARTITIONING,
            bookkeeping=["processed_by"],
        )
        self.event_quarantine = AppendOnlyTable(
            spark, f"{root}/event_quarantine", f"{EVENTS.schema}, {_QUARANTINE_COLUMNS}"
        )
        self.label_quarantine = AppendOnlyTable(
            spark, f"{root}/label_quarantine", f"{LABELS.schema}, {_QUARANTINE_COLUMNS}"
        )
        self.findings = FindingsLog(spark, warehouse, "event_load")
        self.added_placements = AppendOnlyTable(
            spark, f"{root}/added_placements", SCHEMAS["placements"]
        )
        self.added_actions = AppendOnlyTable(
            spark,
            f"{root}/added_actions",
            "page_cd string, action_cd string, update_no bigint",
        )
        # Updates use a separate sequence so they cannot change the number of a load awaiting retry.
        self.loads = RunLedger(spark, f"{root}/loads")
        self.updates = RunLedger(spark, f"{root}/updates")

    def next_load(self, run_date: date) -> LoadRun:
        """Return the run that follows the last committed load."""
        load_number = self.loads.last() + 1
        return LoadRun(f"load-{load_number}", run_date, load_number)

    def processed_manifests(self, days: Collection[Partition] = ((),)) -> DataFrame:
        """Return the manifest ledger rows processed by committed loads, optionally limited to ``days``."""
        return self.ledger.read(days, placed=True).filter(
            F.col("processed_by") <= self.loads.last()
        )

    def read_fact(self) -> DataFrame:
        """Read the fact table, including each row's ``load_dt``."""
        return self.fact.read().drop("load_name")

    def publish(self, rows: DataFrame, days: Collection[date], load: LoadRun) -> None:
        """Archive the existing rows for ``days``, then overwrite those partitions with ``rows``.

        An existing ``load_dt`` column is preserved. A retry retains what the previous attempt archived, and
        identifies that attempt's fact rows by load name.
        """
        if set(days) & set(self.fact.days()):
            archived = self.archive.read([(load.name,)])
            superseded_rows = (
                self.fact.read_days(days)
                .filter(F.col("load_name") != load.name)
                .join(
                    archived.select("transaction_dt").distinct(),
                    "transaction_dt",
                    "left_anti",
                )
                .select(
                    *facts.FACT_COLUMNS,
                    F.col("load_dt").alias("original_load_dt"),
                    load.load_ts.alias("load_ts"),
                )
            )
            # The rows are already partitioned by day, so no shuffle is needed.
            rows_to_archive = superseded_rows.withColumn("load_name", F.lit(load.name))
            self.archive.replace(
                rows_to_archive, partitions=[], tasks=get_shuffle_partitions(self.spark)
            )
        load_dt = (
            F.col("load_dt") if "load_dt" in rows.columns else F.lit(load.run_date)
        )
        self.fact.replace_days(
            rows.withColumns({"load_dt": load_dt, "load_name": F.lit(load.name)}), days
        )


def load_events(inputs: EventInputs, store: FactStore, run_date: date) -> list[date]:
    """Load every due day that has an unprocessed manifest, and return the days that were written.

    This covers new days, days that previously produced no rows, and days with a late or resent hour. A day
    that produces no rows is left unchanged and retried on the next run.
    """
    parsed_manifests = manifests.parse_manifests(inputs.landing)
    pending = parsed_manifests.filter(manifests.is_due(parsed_manifests)).join(
        store.processed_manifests(), "manifest_name", "left_anti"
    )
    return backfill(
        inputs, store, run_date, collect_distinct_dates(pending, "transaction_dt")
    )


def backfill(
    inputs: EventInputs, store: FactStore, run_date: date, days: Collection[date]
) -> list[date]:
    """Rebuild ``days``, whether or not they are due or have changed. Return those that were written.

    A day is refused if a manifest it was built from is missing from the landing store, because the
    rebuild would lose that hour's data.
    """
    return [
        day
        for batch in batch_days(days) or [[]]
        for day in _load(inputs, store, run_date, batch)
    ]


def batch_days(days: Collection[date]) -> list[list[date]]:
    """Sort ``days`` and split them into batches of at most ``DAYS_PER_LOAD``."""
    days = sorted(days)
    return [
        days[start : start + DAYS_PER_LOAD]
        for start in range(0, len(days), DAYS_PER_LOAD)
    ]


def _load(
    inputs: EventInputs, store: FactStore, run_date: date, days: Collection[date]
) -> list[date]:
    load = store.next_load(run_date)
    parsed_manifests = manifests.parse_manifests(inputs.landing)
    refused_days, pending_days = run_concurrently(
        store.spark,
        lambda: _find_days_with_missing_manifests(store, parsed_manifests, days),
        lambda: store.ledger.partitions_of(
            parsed_manifests.join(
                store.processed_manifests(), "manifest_name", "left_anti"
            )
        ),
    )
    days = sorted(set(days) - refused_days)
    with Scratch(store.spark) as scratch:
        listed_files = scratch.keep(
            inputs.data_files(manifests.parse_manifests_for_days(inputs.landing, days))
        )
        findings = [
            event_findings.check_manifests(parsed_manifests, listed_files, days),
            event_findings.report_refused_days(store.spark, refused_days),
        ]
        loaded_days = rebuild_days(
            inputs,
            scratch.keep(manifests.select_input_files(listed_files)),
            store,
            load,
            days,
            findings,
        )
    register_manifests(store, parsed_manifests, pending_days, loaded_days, load.number)
    store.loads.finish(load.number, run_dt=run_date)
    return loaded_days


def rebuild_days(
    inputs: EventInputs,
    files: DataFrame,
    store: FactStore,
    load: LoadRun,
    days: Sequence[date],
    found: Sequence[DataFrame] = (),
    *,
    empty_unusable: bool = False,
) -> list[date]:
    """Rebuild, publish and audit ``days``, record their findings, and return the days that have rows.

    ``files`` is the output of ``manifests.select_input_files``. A stored day that now produces no rows is left
    unchanged, or truncated if ``empty_unusable`` is set. Findings passed in ``found`` are also recorded.
    The caller is responsible for committing the load.
    """
    inputs = inputs.with_additions(store)
    with Scratch(store.spark) as scratch:
        staged_rows = _stage_fact_rows(inputs, files, store, load, scratch)
        day_totals = quality.count_duplicate_keys(
            staged_rows, facts.FACT_GRAIN, hashes_first=True
        )
        if empty_unusable:
            stored_days = values_frame(
                store.spark,
                set(days) & set(store.fact.days()),
                "transaction_dt",
                "date",
            )
            day_totals = day_totals.join(stored_days, "transaction_dt", "full").fillna(
                0
            )
        staged_days, fact_rows = run_concurrently(
            store.spark,
            lambda: scratch.keep(audit.with_control_totals(day_totals, inputs.reports)),
            lambda: inputs.standardize(staged_rows),
        )
        row_counts_by_day = dict(
            sorted(staged_days.select("transaction_dt", "fact_rows").collect())
        )
        loaded_days = [day for day, row_count in row_counts_by_day.items() if row_count]
        prior_audit = store.audit.read_other_runs(load.name)

        def publish_and_audit() -> None:
            store.publish(fact_rows, row_counts_by_day, load)
            _append_audit(store, staged_days, list(row_counts_by_day), load)

        def record_findings() -> None:
            quarantined = (
                table.read_run(load.name)
                for table in (store.event_quarantine, store.label_quarantine)
            )
            rebuild_findings = [
                event_findings.check_staged_days(
                    staged_days, days, loaded_days, prior_audit
                ),
                event_findings.report_quarantined_rows(*quarantined),
                event_findings.check_fact_rows(
                    fact_rows, store.findings.read_other_runs(load.name)
                ),
            ]
            store.findings.record(
                union_all([*found, *rebuild_findings]), load.run_date, load.name
            )

        run_concurrently(store.spark, publish_and_audit, record_findings)
    return loaded_days


def register_manifests(
    store: FactStore,
    parsed_manifests: DataFrame,
    days: Collection[Partition],
    loaded_days: Sequence[date],
    load_number: int,
) -> None:
    """Upsert all manifests for ``days`` into the ledger, marking those for ``loaded_days`` as processed."""
    day = F.expr(MANIFEST_DAY_PARTITIONING["day"])
    day_manifests = manifests.flag_duplicates(
        parsed_manifests.withColumn("day", day).filter(
            day.isin([str(value) for (value,) in days])
        )
    )
    already_processed = store.processed_manifests(days).select(
        "manifest_name", "processed_by"
    )
    processed_by = F.coalesce(
        "processed_by", F.when(F.col("transaction_dt").isin(loaded_days), load_number)
    )
    processed_flag = F.when(
        F.isnotnull("transaction_dt"), to_yn_flag(processed_by.isNotNull())
    )
    ledger_rows = day_manifests.join(
        already_processed, "manifest_name", "left"
    ).withColumns({"processed_by": processed_by, "processed_flag": processed_flag})
    store.ledger.replace(
        upsert(store.ledger.read(days, placed=True), ledger_rows, ["manifest_name"]),
        days,
    )


def _stage_fact_rows(
    inputs: EventInputs,
    files: DataFrame,
    store: FactStore,
    load: LoadRun,
    scratch: Scratch,
) -> DataFrame:
    """Aggregate the rows in ``files`` into a scratch table and quarantine invalid rows."""
    events, labels = inputs.deliveries(files, scratch)
    staged_rows, *_ = run_concurrently(
        store.spark,
        lambda: scratch.keep(
            facts.aggregate_to_fact_grain(
                facts.enrich_auctions_by_delivery(events, labels, inputs.placements)
            )
        ),
        lambda: store.event_quarantine.append(
            quality.find_invalid_events(events, inputs.placements), load.name
        ),
        lambda: store.label_quarantine.append(
            quality.find_invalid_labels(labels), load.name
        ),
    )
    return staged_rows


def _find_days_with_missing_manifests(
    store: FactStore, parsed_manifests: DataFrame, days: Collection[date]
) -> set[date]:
    loaded_manifests = store.processed_manifests(list(zip(days))).filter(
        F.col("duplicate_manifest_ind") == "N"
    )
    return collect_distinct_dates(
        loaded_manifests.join(parsed_manifests, "manifest_name", "left_anti"),
        "transaction_dt",
    )


def _append_audit(
    store: FactStore, staged_days: DataFrame, days: list[date], load: LoadRun
) -> None:
    """Append audit rows for the written ``days``, then update the reconciliation and day control tables."""
    audit_rows = audit.build_audit_rows(
        staged_days, store.fact.read_days(days), store.archive.read([(load.name,)])
    )
    load_metadata = {
        "dataset_name": F.lit(store.DATASET),
        "table_name": F.lit(store.FACT),
        "load_id": F.lit(load.number),
        "load_ts": load.load_ts,
    }
    store.audit.append(audit_rows.withColumns(load_metadata), load.name)
    flags = {
        "processed_flag": F.lit("Y"),
        "historical_file_flag": to_yn_flag(F.col("rows_removed_count").isNotNull()),
    }
    reconciliation_rows = audit.reconciliation(store.audit.read()).filter(
        F.col("report_dt").isin(days)
    )
    run_concurrently(
        store.spark,
        lambda: store.reconciliation.append(
            reconciliation_rows.withColumn("load_dt", F.lit(load.run_date)), load.name
        ),
        lambda: store.day_control.replace_days(
            store.audit.read_run(load.name).withColumns(flags)
        ),
    )


def catch_up_day_control(
    landing: DataFrame, store: FactStore, first_run: date, last_run: date
) -> DataFrame:
    """Update the day control table for all daily runs through ``last_run``, and return each run's assigned dates.

    ``first_run`` is the initial run, which treats everything that has already arrived as pending. Runs with
    no date ready to load are reported as findings.
    """
    load_plan = manifests.plan_daily_loads(
        manifests.parse_manifests(landing), first_run, last_run
    )
    load_plan = Scratch(store.spark).keep(load_plan)
    control_rows = load_plan.groupBy("transaction_dt").agg(
        F.lit("Y").alias("processed_flag"),
        F.max_by("historical_file_flag", "run_dt").alias("historical_file_flag"),
        at_time(F.max("run_dt"), manifests.RUN_TIME).alias("load_ts"),
    )
    idle_runs = date_range(store.spark, first_run, last_run, "run_dt").join(
        load_plan, "run_dt", "left_anti"
    )
    idle_findings = event_findings.nothing_ready(idle_runs, F.col("run_dt"))
    run_name = f"catch-up-{last_run}"
    run_concurrently(
        store.spark,
        lambda: store.day_control.replace_days(control_rows),
        lambda: store.findings.record(idle_findings, last_run, run_name),
    )
    return load_plan
