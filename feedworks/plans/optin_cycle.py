"""The daily opt-in cycle: load and refresh combined, with a history of when each vendor was listed and sent.

Dates are processed in batches rather than one at a time. Each delivery is validated against the master snapshot
for its load date, and all daily lists are derived in one query plan, so backfilling a month takes about as many
steps as a single day. The resulting tables and findings match those of running each day separately.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators import listing_periods, optin, rule_files
from feedworks.operators.joins import broadcast_if_small
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans import optin as jobs
from feedworks.plans.optin import OptinSettings, OptinStore
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.tables import TableChange, write_together

DAYS_PER_RUN = 31
_OPEN_PERIOD_PARTITIONS = [("none",)]


def run_cycle(
    bundle_files: DataFrame,
    static_rows: DataFrame,
    agency_master: DataFrame,
    store: OptinStore,
    first: date = date.min,
    last: date = date.max,
    settings: OptinSettings = OptinSettings(),
) -> list[date]:
    """Run each date of the agency master from ``first`` to ``last`` that is not finished yet, and return them.

    A day loads the deliveries that were complete by its end, follows that day's master, and sends the extract
    of every customer whom the vendor limit does not block.
    """
    last_cycle_date = store.runs.entry(store.runs.last()).cycle_dt
    snapshots_in_range = agency_master.filter(
        f"snapshot_dt BETWEEN DATE '{first}' AND DATE '{last}'"
    )
    pending_snapshots = (
        snapshots_in_range.filter(f"snapshot_dt > DATE '{last_cycle_date}'")
        if last_cycle_date
        else snapshots_in_range
    )
    days = sorted(collect_distinct_dates(pending_snapshots, "snapshot_dt"))
    for start in range(0, len(days), DAYS_PER_RUN):
        batch_days = days[start : start + DAYS_PER_RUN]
        master_snapshots = agency_master.filter(
            F.col("snapshot_dt").between(batch_days[0], batch_days[-1])
        )
        with Scratch(store.spark) as scratch:
            _run_days(
                bundle_files,
                static_rows,
                master_snapshots,
                store,
                batch_days,
                settings,
                scratch,
            )
    if days or last_cycle_date:
        jobs.purge_refresh_history(
            store.refresh_history, days[-1] if days else last_cycle_date, settings
        )
    return days


def _run_days(
    bundle_files: DataFrame,
    static_rows: DataFrame,
    master_snapshots: DataFrame,
    store: OptinStore,
    days: list[date],
    settings: OptinSettings,
    scratch: Scratch,
) -> None:
    run = store.begin(scratch)
    existing_rules = store.accepted_rules()
    first_master = optin.get_master_as_of(master_snapshots, days[0])
    last_master = optin.get_master_as_of(master_snapshots, days[-1])
    deliveries = rule_files.with_load_day(
        jobs.find_new_deliveries(bundle_files, store), bundle_files, days
    )
    ingest_result, first_day_changes = run_concurrently(
        store.spark,
        lambda: jobs.ingest_deliveries(
            deliveries, static_rows, master_snapshots, store, run.name, scratch
        ),
        lambda: jobs.compute_master_changes(
            existing_rules, first_master, store, run, scratch
        ),
    )
    rule_log = existing_rules.union(ingest_result.rules)
    load_days = ingest_result.rules.select(
        "file_id", F.col("load_ts").cast("date").alias("load_dt")
    ).distinct()

    def compute_final_update() -> jobs.StateUpdate:
        net_changes = (
            first_day_changes
            if len(days) == 1
            else jobs.compute_master_changes(
                existing_rules, last_master, store, run, scratch
            )
        )
        return jobs.compute_state_update(
            net_changes,
            ingest_result.rules,
            existing_rules,
            last_master,
            store,
            run,
            scratch,
        )

    update, daily_lists = run_concurrently(
        store.spark,
        compute_final_update,
        lambda: scratch.keep(
            listing_periods.build_daily_lists(
                rule_log, load_days, master_snapshots, days
            )
        ),
    )
    over_limit_agencies = scratch.keep(
        listing_periods.find_daily_over_limit(daily_lists, days, settings.vendor_limit)
    )
    limit_findings = jobs.vendor_limit_findings(
        over_limit_agencies.withColumnRenamed("snapshot_dt", "run_dt"), settings
    )

    # A rule is expanded against the master for its load date, so only later snapshots produce changes for it.
    master_changes = optin.compute_membership_delta(rule_log, master_snapshots).join(
        load_days, "file_id", "left"
    )
    master_changes = master_changes.filter(
        "load_dt IS NULL OR load_dt < snapshot_dt"
    ).drop("load_dt")
    # An interrupted attempt that reached the details update has already recorded the first day's changes.
    if first_day_changes is not None and run.unsettled is None:
        master_changes = master_changes.unionByName(
            first_day_changes.withColumn("snapshot_dt", F.lit(days[0]))
        )
    period_and_extract_changes, *_ = run_concurrently(
        store.spark,
        lambda: _build_period_and_extract_changes(
            daily_lists,
            over_limit_agencies,
            store,
            days,
            f"after-{run.before.cycle_dt or date.min}",
            settings,
        ),
        lambda: store.load_findings.record(
            ingest_result.findings.unionByName(limit_findings), days[-1], run.name
        ),
        lambda: jobs.record_master_changes(
            master_changes.withColumnRenamed("snapshot_dt", "refresh_dt"), days, store
        ),
    )
    write_together(*ingest_result.changes, update.touched)
    changes = update.detail_change, update.list_change, *period_and_extract_changes
    store.finish(
        run,
        last_master,
        *changes,
        cycle_dt=days[-1],
        extract_limit=settings.vendor_limit,
    )


def _snapshot_open_periods(store: OptinStore, batch_id: str) -> DataFrame:
    """Return the periods that were open before the batch, saving a snapshot so retries start from the same state."""
    if not (store.prior_periods.has_run(batch_id) and store.prior_periods.is_written()):
        # An all-null placeholder row ensures the snapshot exists even if no period is open.
        placeholder_row = store.spark.range(0, 1, numPartitions=1).drop("id")
        snapshot = store.periods.read(_OPEN_PERIOD_PARTITIONS).unionByName(
            placeholder_row, allowMissingColumns=True
        )
        store.prior_periods.replace(snapshot.withColumn("run", F.lit(batch_id)))
    return store.prior_periods.read_run(batch_id).filter("from_dt IS NOT NULL")


def _build_period_and_extract_changes(
    daily_lists: DataFrame,
    over_limit_agencies: DataFrame,
    store: OptinStore,
    days: list[date],
    batch_id: str,
    settings: OptinSettings,
) -> list[TableChange]:
    """Build the changes to the listing periods and to each customer's extract as of its last unblocked day."""
    blocked_customers = broadcast_if_small(
        listing_periods.compute_blocked_days(over_limit_agencies, days)
    )
    flagged_lists = daily_lists.join(blocked_customers, "customer_id", "left")
    last_sent_dt = F.array_max(F.coalesce("open_days", F.lit(days)))
    periods = listing_periods.extend_periods(
        _snapshot_open_periods(store, batch_id), flagged_lists, days
    )
    closed_by = F.when(F.isnull("to_dt"), "none").otherwise(batch_id)
    last_sent_list = flagged_lists.filter(
        listing_periods.is_listed_on(last_sent_dt, days)
    )
    extract = optin.vendor_extract(last_sent_list, settings.vendor_limit)
    retained_extract = store.extract.read().join(
        blocked_customers.filter("size(open_days) = 0"), "customer_id", "left_semi"
    )
    return [
        TableChange(
            store.periods,
            periods.withColumn("closed_by", closed_by),
            [*_OPEN_PERIOD_PARTITIONS, (batch_id,)],
        ),
        TableChange(
            store.extract, extract.unionByName(retained_extract), store.buckets
        ),
    ]
