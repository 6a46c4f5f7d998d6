"""Load daily full snapshots into eight SCD Type 2 history tables.

The members of applied bundles are retained so that a late or resent snapshot can be replayed in timestamp
order. A load commits by writing to the run ledger last. Until then, a retry reuses the same run ID and
overwrites any output of the interrupted attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import (
    ERROR,
    WARNING,
    Check,
    as_findings,
    bad_line_findings,
    run_checks,
)
from feedworks.frames import union_all
from feedworks.functions.text import to_yn_flag
from feedworks.functions.times import format_timestamp
from feedworks.operators import history, snapshots
from feedworks.operators.dimensions import CAMPAIGN, DIMENSIONS, Dimension
from feedworks.plans.history_tables import (
    SNAPSHOT_YEAR_PARTITIONING,
    SOURCE_BUCKETS,
    HistoryTables,
)
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.extracts import write_report
from feedworks.sinks.tables import (
    TableChange,
    FindingsLog,
    AppendOnlyTable,
    RunLedger,
    Table,
    VersionedTable,
    write_together,
)
from feedworks.sources import archives
from feedworks.sources.delimited import BAD_MEMBER_LINE_SCHEMA

_LEDGER_SCHEMA = """
    bundle string, source_cd string, stamp bigint, snapshot_dt date, status string,
    duplicate_reference_ind string, verdict string, processed_flag string, kept_in array<string>,
    written_by string, was_applied boolean"""
_REOPENED_SCHEMA = """
    source_cd string, dimension string, business_key string, detected_stamp bigint, effective_ts timestamp_ntz,
    discontinue_ts timestamp_ntz"""


class HistoryStore(HistoryTables):
    """The dimension load's tables, stored under ``dimensions`` in the warehouse."""

    def __init__(
        self, spark: SparkSession, warehouse: str, buckets: int = SOURCE_BUCKETS
    ) -> None:
        root = f"{warehouse}/dimensions"
        super().__init__(spark, root, buckets)
        self.ledger = Table(
            spark,
            f"{root}/snapshot_ledger",
            _LEDGER_SCHEMA,
            SNAPSHOT_YEAR_PARTITIONING,
            bookkeeping=["written_by", "was_applied"],
        )
        self.members = AppendOnlyTable(
            spark, f"{root}/snapshot_members", f"stamp bigint, {archives.MEMBER_SCHEMA}"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{root}/quarantine", BAD_MEMBER_LINE_SCHEMA
        )
        self.reopened = AppendOnlyTable(
            spark, f"{root}/reopened_rows", _REOPENED_SCHEMA
        )
        self.reports = f"{root}/reopened_reports"
        self.findings = FindingsLog(spark, warehouse, "dimension_load")
        self.loads = RunLedger(spark, f"{root}/loads")


def load_dimensions(
    bundle_files: DataFrame, store: HistoryStore, run_date: date, *, align: bool = True
) -> None:
    """Apply each source's unprocessed snapshots in timestamp order, stopping at the first incomplete or invalid one.

    Applied snapshots are rolled back only for a valid late or resent snapshot. With ``align``, no new creative
    version starts before its campaign's. Finally, closed rows past the retention period are purged.
    """

    def unpack(pending: DataFrame, scratch: Scratch) -> DataFrame:
        pending_files = bundle_files.join(
            pending, F.col("file_name") == F.col("bundle"), "left_semi"
        )
        return archives.unpack_tars(pending_files, scratch=scratch)

    _load(bundle_files.select("file_name"), unpack, store, run_date, align)


def load_unpacked_dimensions(
    members: DataFrame, store: HistoryStore, run_date: date
) -> None:
    """Like ``load_dimensions``, for snapshots that were delivered unpacked and need no marker."""

    def select_pending_members(pending: DataFrame, _: Scratch) -> DataFrame:
        return members.join(pending, "bundle", "left_semi").withColumn(
            "fault", F.lit(None).cast("string")
        )

    _load(
        _with_markers(members.select("bundle").distinct()),
        select_pending_members,
        store,
        run_date,
        align=True,
    )


def _load(
    file_names: DataFrame,
    unpack: Callable[[DataFrame, Scratch], DataFrame],
    store: HistoryStore,
    run_date: date,
    align: bool,
) -> None:
    run_number = store.loads.last() + 1
    run_id = f"load-{run_number}"
    is_pending = (
        (F.col("status") == "ready")
        & (F.col("duplicate_reference_ind") == "N")
        & F.isnull("kept_in")
    )
    is_applied = F.when(F.col("is_held"), F.col("was_applied")).otherwise(
        F.col("verdict") == "accepted"
    )
    state_columns = {
        "processed_flag": to_yn_flag(is_applied),
        "kept_in": F.coalesce("kept_in", F.when(is_applied, F.lit([run_id]))),
    }
    with Scratch(store.spark) as scratch:
        ledger = scratch.keep(_build_ledger(file_names, store, run_id))
        unpacked = unpack(ledger.filter(is_pending), scratch)
        members = archives.readable_members(unpacked)
        updated_ledger = scratch.keep(
            history.hold_rejected_sources(
                history.mark_replay(_verdicts(ledger, members))
            ).withColumns(state_columns)
        )
        findings = [
            _bundle_findings(updated_ledger),
            archives.unreadable_archives(unpacked),
        ]
        if replay := history.plan_replay(updated_ledger):
            new_bundles = updated_ledger.filter(F.array_contains("kept_in", run_id))
            store.members.append(
                members.join(new_bundles, "bundle").sortWithinPartitions("stamp"),
                run_id,
            )
            rows, line_findings = run_concurrently(
                store.spark,
                lambda: scratch.keep(replay.rows(store.members.read_run, scratch)),
                lambda: _quarantine_bad_lines(
                    store.members.read_run(run_id), store, run_id
                ),
            )
            changes, reopened = store.replayed(
                replay, rows, run_id, scratch, align=align
            )
            new_rows = rows.join(new_bundles, ["source_cd", "stamp"], "left_semi")
            findings += [
                line_findings,
                _duplicate_key_findings(new_rows),
                _reopened_findings(reopened),
            ]
            run_concurrently(
                store.spark,
                lambda: store.reopened.append(reopened, run_id),
                lambda: write_reopened_reports(reopened, f"{store.reports}/{run_id}"),
                lambda: store.findings.record(union_all(findings), run_date, run_id),
            )
        else:
            if changes := store.restored(run_id):
                changes.append(store.reopened.appended(store.reopened.read([]), run_id))
            store.findings.record(union_all(findings), run_date, run_id)
        ledger_change = TableChange(
            store.ledger,
            updated_ledger.withColumn("written_by", F.lit(run_id)),
            store.ledger.partitions(),
        )
        write_together(*changes, ledger_change)
    store.loads.finish(run_number, run_dt=run_date)
    purge_closed_rows(store, run_date)


def _with_markers(bundles: DataFrame) -> DataFrame:
    names = F.array("bundle", F.concat("bundle", F.lit(snapshots.MARKER_SUFFIX)))
    return bundles.select(F.explode(names).alias("file_name"))


def _build_ledger(file_names: DataFrame, store: HistoryStore, run_id: str) -> DataFrame:
    """Build the ledger from the inbox and all bundles with retained members, which may no longer be in the inbox.

    Changes made by an earlier attempt with the same ``run_id`` are ignored.
    """
    was_applied = (
        f"if(written_by = '{run_id}', was_applied, processed_flag = 'Y') AS was_applied"
    )
    entries = store.ledger.read(placed=True).filter(
        ~F.array_contains("kept_in", run_id)
    )
    retained_bundles = entries.selectExpr("bundle", "kept_in", was_applied)
    return (
        snapshots.snapshot_ledger(file_names.union(_with_markers(retained_bundles)))
        .join(retained_bundles, "bundle", "left")
        .fillna(False)
    )


def _verdicts(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every bundle in the ledger. Retained bundles already passed and are not unpacked again."""
    with_counts = ledger.join(snapshots.count_bundle_errors(members), "bundle", "left")
    for name in ("missing_members", "sidecar_faults"):
        with_counts = with_counts.withColumn(
            name, F.when(F.isnull("kept_in"), F.col(name)).otherwise(0)
        )
    return snapshots.with_validation_status(with_counts)


def _quarantine_bad_lines(
    members: DataFrame, store: HistoryStore, run_id: str
) -> DataFrame:
    """Quarantine the malformed lines in ``members`` and return the corresponding findings."""
    store.quarantine.append(snapshots.find_malformed_lines(members), run_id)
    return bad_line_findings(store.quarantine.read_run(run_id), archives.member_path())


def _bundle_findings(validated_bundles: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    bundle = F.col("bundle")
    rejection_reason = (
        F.when(F.col("status") == "no_marker", "the marker is missing")
        .when(F.col("status") == "no_data", "the archive is missing")
        .when(F.isnull("missing_members"), "the archive is unreadable or empty")
        .otherwise(
            F.format_string(
                "%d members are missing and %d miscounted",
                "missing_members",
                "sidecar_faults",
            )
        )
    )
    return run_checks(
        validated_bundles,
        Check(
            "rejected_snapshot", ERROR, verdict == "rejected", bundle, rejection_reason
        ),
        Check(
            "waiting_snapshot",
            WARNING,
            verdict == "waiting",
            bundle,
            "an earlier snapshot was rejected",
        ),
        Check(
            "history_held",
            WARNING,
            F.col("is_held") & (verdict == "rejected"),
            bundle,
            "the history stays as it was",
        ),
    )


def _aggregate_findings(
    df: DataFrame, check: str, stamp_column: str, detail: str
) -> DataFrame:
    key_counts = df.groupBy("source_cd", stamp_column, "dimension").agg(
        F.count("*").alias("keys"), F.min("business_key").alias("first_key")
    )
    return as_findings(
        key_counts,
        check,
        WARNING,
        subject=F.concat_ws(
            "/", "source_cd", F.col(stamp_column).cast("string"), "dimension"
        ),
        detail=F.concat(F.lit(f"{detail}, such as "), "first_key"),
        occurrences=F.col("keys"),
    )


def _duplicate_key_findings(df: DataFrame) -> DataFrame:
    return _aggregate_findings(
        df.filter("is_conflict"),
        "repeated_keys",
        "stamp",
        "keys repeat with different values",
    )


def _reopened_findings(reopened: DataFrame) -> DataFrame:
    return _aggregate_findings(
        reopened, "reopened_rows", "detected_stamp", "the previous snapshot lacked keys"
    )


def write_reopened_reports(
    reopened: DataFrame, output_dir: str, max_rows: int | None = None
) -> None:
    """Write one report per affected dimension with the keys and validity intervals of ``reopened`` versions."""
    affected = {
        row.dimension for row in reopened.select("dimension").distinct().collect()
    }
    validity_columns = [
        format_timestamp(F.col(name)).alias(name) for name in history.VALIDITY_COLUMNS
    ]

    def write(dimension: Dimension) -> None:
        rows = dimension.rows_of(reopened).select(
            "source_cd",
            *(dimension.field(name).alias(name) for name in dimension.key),
            *validity_columns,
        )
        write_report(rows, output_dir, f"{dimension.name}_reopened", max_rows)

    run_concurrently(
        reopened.sparkSession,
        *(partial(write, dim) for dim in DIMENSIONS if dim.name in affected),
    )


def write_truncated_reports(
    reopened: DataFrame, store: HistoryStore, run_date: date, max_rows: int
) -> None:
    """Write reports truncated to ``max_rows`` for email, and record how many rows each one omits."""
    write_reopened_reports(reopened, f"{store.reports}/short-{run_date}", max_rows)
    truncation_findings = as_findings(
        reopened.groupBy("dimension").count().filter(F.col("count") > max_rows),
        "report_cut_short",
        WARNING,
        subject=F.col("dimension"),
        detail=f"reopened rows beyond the first {max_rows} are not in the report",
        occurrences=F.col("count") - max_rows,
    )
    store.findings.record(truncation_findings, run_date, f"short-reports-{run_date}")


def stage_snapshots(
    members: DataFrame, store: HistoryStore, run_date: date, scratch: Scratch
) -> DataFrame:
    """Parse the accepted bundles in unpacked ``members`` and return their rows without applying them.

    Malformed lines are quarantined, and duplicate keys with conflicting values are reported.
    """
    run_id = f"staging-{run_date}"
    accepted = snapshots.get_accepted_snapshots(snapshots.validate_bundles(members))
    accepted = scratch.keep(accepted.select("bundle", "source_cd", "stamp"))
    rows, line_findings = run_concurrently(
        store.spark,
        lambda: scratch.keep(snapshots.snapshot_rows(members, accepted)),
        lambda: _quarantine_bad_lines(
            members.join(accepted, "bundle", "left_semi"), store, run_id
        ),
    )
    store.findings.record(
        line_findings.unionByName(_duplicate_key_findings(rows)), run_date, run_id
    )
    return rows.drop("is_conflict")


def purge_closed_rows(
    store: HistoryStore, as_of: date, months: int = history.RETENTION_MONTHS
) -> None:
    """Delete closed versions past retention from dimensions that expire, rewriting only the affected partitions."""
    expiring = (table for dimension, table in store.tables.items() if dimension.expires)
    run_concurrently(
        store.spark,
        *(
            partial(table.delete, history.is_expired(as_of, months))
            for table in expiring
        ),
    )


def merge_campaign_history(
    existing_history: DataFrame, members: DataFrame, target: VersionedTable
) -> None:
    """Merge each source's latest accepted snapshot into the campaign history and overwrite ``target``.

    ``existing_history`` may be read from ``target`` itself.
    """
    accepted = snapshots.get_accepted_snapshots(snapshots.validate_bundles(members))
    with Scratch(target.spark) as scratch:
        latest = scratch.keep(
            accepted.filter(F.isnull("next_stamp")).select(
                "bundle", "source_cd", "stamp"
            )
        )
        campaigns = history.filter_numeric_id_campaigns(
            CAMPAIGN.to_named(snapshots.snapshot_rows(members, latest, [CAMPAIGN]))
        )
        target.replace(
            history.merge_snapshot(
                existing_history.distinct(), campaigns, latest.drop("bundle")
            ).distinct()
        )
