"""Repair the fact table after additions to the manually maintained lookups.

Like a load, an update archives and rewrites only the days it changes. It commits to the update ledger last.
Updates are idempotent: a failed update can be retried, and rerunning a completed one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.findings import WARNING, as_findings
from feedworks.operators import facts, quality
from feedworks.operators.joins import update_from
from feedworks.operators.ordering import collect_distinct_dates
from feedworks.plans.event_load import EventInputs, FactStore, LoadRun, backfill


class RepairResult(NamedTuple):
    """The days a repair ``reloaded`` from source files, and those it only ``updated`` in place."""

    reloaded: list[date]
    updated: list[date]


def repair_lookups(
    inputs: EventInputs,
    store: FactStore,
    placements: DataFrame,
    page_actions: DataFrame,
    run_date: date,
) -> RepairResult:
    """Register ``placements`` and ``page_actions`` for future loads and apply them to the existing fact table.

    Days with events quarantined for a tag that is now known are reloaded, so those events are included in the
    aggregates. On other days, only the action of the added pages is updated. Placements with an existing ID
    are ignored, as are additions with a null ID, page or action. Conflicting actions for the same page raise
    an error.
    """
    update_run = _next_update_run(store, run_date)
    actions = page_actions.select("page_cd", "action_cd").dropna().distinct()

    def apply_new_actions(rows: DataFrame) -> DataFrame:
        return update_from(rows, actions, ["page_cd"], ["action_cd"])

    # Fail fast on conflicting actions before anything is written.
    apply_new_actions(store.read_fact())
    existing_placements = inputs.placements.unionByName(
        store.added_placements.read_other_runs(update_run.name)
    )
    new_placements = placements.dropna(subset="placement_id").join(
        existing_placements, "placement_id", "left_anti"
    )
    store.added_actions.append(
        actions.withColumn("update_no", F.lit(update_run.number)), update_run.name
    )
    store.added_placements.append(new_placements, update_run.name)

    days_to_reload = _find_days_with_recoverable_events(
        store, inputs.with_additions(store).placements
    )
    reloaded_days = (
        backfill(inputs, store, run_date, days_to_reload) if days_to_reload else []
    )
    return RepairResult(
        reloaded_days, _rewrite_updated_days(store, apply_new_actions, update_run)
    )


def update_fact(
    store: FactStore,
    source: DataFrame,
    join_keys: Sequence[str],
    update_columns: Sequence[str],
    run_date: date,
) -> list[date]:
    """Set ``update_columns`` from ``source`` on fact rows matched by ``join_keys``. Return the dates that changed."""
    if "transaction_dt" in update_columns:
        raise ValueError("An update cannot move rows to another day.")
    return _rewrite_updated_days(
        store,
        lambda rows: update_from(rows, source, join_keys, update_columns),
        _next_update_run(store, run_date),
    )


def correct_city_codes(
    store: FactStore, fixes: DataFrame, run_date: date
) -> list[date]:
    """Apply city ``fixes`` to the fact table and report the ambiguous ones. Return the dates that changed.

    Raw values and each row's ``load_dt`` are preserved.
    """
    ambiguous_fix_findings = as_findings(
        facts.summarize_city_fixes(fixes).filter(F.col("choices") > 1),
        "ambiguous_city_fix",
        WARNING,
        subject=F.col("city_value"),
        detail="the fixes give several codes, so none is applied",
        occurrences=F.col("choices"),
    )
    store.findings.record(ambiguous_fix_findings, run_date, f"city-fixes-{run_date}")
    return _rewrite_updated_days(
        store,
        lambda rows: facts.fix_city_codes(rows, fixes),
        _next_update_run(store, run_date),
    )


def _next_update_run(store: FactStore, run_date: date) -> LoadRun:
    update_number = store.updates.last() + 1
    return LoadRun(f"update-{update_number}", run_date, update_number)


def _rewrite_updated_days(
    store: FactStore, transform: Callable[[DataFrame], DataFrame], update_run: LoadRun
) -> list[date]:
    """Rewrite the day partitions in which ``transform`` flags at least one row as ``is_updated``."""
    fact_rows = store.read_fact()
    archived = store.archive.read([(update_run.name,)])
    if archived.inputFiles():
        # If a previous attempt failed partway through a partition overwrite, that day exists only in the archive.
        missing_rows = archived.join(
            fact_rows.select("transaction_dt").distinct(), "transaction_dt", "left_anti"
        )
        fact_rows = fact_rows.unionByName(
            missing_rows.withColumnRenamed("original_load_dt", "load_dt").drop(
                "load_ts"
            )
        )
    transformed = transform(fact_rows)
    if updated_days := sorted(
        collect_distinct_dates(transformed.filter("is_updated"), "transaction_dt")
    ):
        store.publish(
            transformed.filter(F.col("transaction_dt").isin(updated_days)),
            updated_days,
            update_run,
        )
    store.updates.finish(update_run.number, run_dt=update_run.run_date)
    return updated_days


def _find_days_with_recoverable_events(
    store: FactStore, placements: DataFrame
) -> set[date]:
    """Return the days whose latest committed load quarantined events for a tag that is now in ``placements``."""
    committed_audit = store.audit.read().filter(F.col("load_id") <= store.loads.last())
    latest_loads = committed_audit.groupBy(
        F.col("transaction_dt").alias("delivery_dt")
    ).agg(F.max("load_id").alias("load_id"))
    unknown_tag_events = store.event_quarantine.read(placed=True).filter(
        F.col("fault") == quality.UNKNOWN_TAG
    )
    recoverable = (
        unknown_tag_events.selectExpr(
            "delivery_dt",
            "tag_id",
            "bigint(substring_index(run, '-', -1)) AS set_aside_by",
        )
        .distinct()
        .join(placements, F.col("tag_id") == F.col("placement_id"), "left_semi")
        .join(latest_loads, "delivery_dt", "left")
    )
    return collect_distinct_dates(
        recoverable.filter("set_aside_by >= coalesce(load_id, 0)"), "delivery_dt"
    )
