"""Build SCD Type 2 history from successive full snapshots.

Snapshots are processed together rather than sequentially. Each key has one row per snapshot that contains it.
A window orders these rows, and consecutive rows with equal attributes form a version. Any number of snapshots,
sources and dimensions therefore needs one shuffle, and window partitions are bounded by the snapshot count.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedworks.frames import union_all
from feedworks.functions.evaluation import evaluate_once
from feedworks.functions.parsing import parse_timestamp
from feedworks.functions.text import matches_fully, translate_value
from feedworks.functions.times import OPEN_END, is_open, timestamp_literal
from feedworks.operators.dimensions import (
    CAMPAIGN,
    CREATIVE,
    DIMENSIONS,
    ROW_KEY,
    build_key_and_attributes,
)
from feedworks.operators.joins import splittable
from feedworks.operators.snapshots import (
    get_accepted_snapshots,
    snapshot_rows,
    stamp_to_timestamp,
)
from feedworks.scratch import Scratch
from feedworks.sources.delimited import (
    WRONG_FIELD_COUNT,
    ParseResult,
    split_plain_lines,
)

RETENTION_MONTHS = 37

VALIDITY_COLUMNS = ("effective_ts", "discontinue_ts")
# Stamps of the snapshots that opened and closed a version; null if a legacy system did so. A version that the
# legacy system left open also records its original end timestamp and the stamp that first reopened it.
LINEAGE_COLUMNS = ("opened_stamp", "closed_stamp", "primed_end", "reopened_stamp")
VERSION_COLUMNS = (*VALIDITY_COLUMNS, *LINEAGE_COLUMNS)
VERSION_SCHEMA = """
    effective_ts timestamp_ntz, discontinue_ts timestamp_ntz, opened_stamp bigint, closed_stamp bigint,
    primed_end timestamp_ntz, reopened_stamp bigint"""
# The business key comes first so that sort comparisons can be resolved on the prefix alone.
ENTITY_KEY = ("business_key", "dimension", "source_cd")


def _entity_window() -> WindowSpec:
    return Window.partitionBy(*ENTITY_KEY).orderBy("sequence")


def detect_snapshot_changes(snapshot_df: DataFrame) -> DataFrame:
    """Classify the changes between consecutive snapshots as 'new', 'update' or 'delete'.

    ``snapshot_df`` is the output of ``snapshot_rows`` for the snapshots from ``get_accepted_snapshots``.
    """
    window = _entity_window()
    compared = snapshot_df.withColumns(
        {
            "old": F.when(
                F.lag("sequence").over(window) == F.col("sequence") - 1,
                F.lag("attributes").over(window),
            ),
            "stays": F.lead("stamp").over(window).eqNullSafe(F.col("next_stamp")),
        }
    )

    def build_change(
        stamp_col: str, change_type: Column, old: Column, new: Column
    ) -> Column:
        return F.struct(
            F.col(stamp_col).alias("stamp"),
            change_type.alias("change"),
            old.alias("old_attributes"),
            new.alias("new_attributes"),
        )

    old = F.col("old")
    attributes = F.col("attributes")
    upsert_change = build_change(
        "stamp",
        F.when(old.isNull(), "new").when(old != attributes, "update"),
        old,
        attributes,
    )
    delete_change = build_change(
        "next_stamp",
        F.when(~F.col("stays"), "delete"),
        attributes,
        F.lit(None).cast("string"),
    )
    return (
        compared.select(*ROW_KEY, F.inline(F.array(upsert_change, delete_change)))
        .filter(F.col("change").isNotNull())
        .select(
            "source_cd",
            "stamp",
            "dimension",
            "business_key",
            "change",
            "old_attributes",
            "new_attributes",
        )
    )


def trace_versions(snapshot_df: DataFrame, *, repair: bool = True) -> DataFrame:
    """Track each key's versions across snapshots. Pass the result to ``versions`` or ``get_reopened_versions``.

    With ``repair``, a key of a repairable dimension that is missing from a single snapshot is treated as
    present. ``is_leading`` marks versions that start early enough to continue an existing version.
    """
    window = _entity_window()
    repairable = [
        dimension.name for dimension in DIMENSIONS if repair and dimension.repairable
    ]
    # Maximum distance, in snapshots, between two occurrences of a key that does not imply a delete.
    max_distance = F.when(F.col("dimension").isin(repairable), 2).otherwise(1)
    prev_distance = F.col("sequence") - F.lag("sequence").over(window)
    next_distance = F.lead("sequence").over(window) - F.col("sequence")
    flagged = snapshot_df.select(
        *ROW_KEY, "attributes", "sequence", "stamp", "next_stamp"
    ).withColumns(
        {
            "is_leading": prev_distance.isNull() & (F.col("sequence") <= max_distance),
            "is_continuation": (prev_distance <= max_distance)
            & (F.lag("attributes").over(window) == F.col("attributes")),
            "is_last": ~(
                (next_distance <= max_distance)
                & F.lead("attributes").over(window).eqNullSafe(F.col("attributes"))
            ),
            "closed_stamp": F.when(
                next_distance <= max_distance, F.lead("stamp").over(window)
            ).otherwise(F.col("next_stamp")),
            "is_reopened": (next_distance > 1) & (next_distance <= max_distance),
        }
    )
    # Forward-fill each version's start from its first row to its last row, which holds the end stamp.
    version_start = F.when(
        ~F.col("is_continuation").eqNullSafe(True), F.struct("stamp", "is_leading")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled = {
        "opening": F.last(version_start, ignorenulls=True).over(running_window),
        "reopened_stamp": F.min(
            F.when(F.col("is_reopened"), F.col("closed_stamp"))
        ).over(running_window),
    }
    return (
        flagged.withColumns(forward_filled)
        .filter(F.col("is_last") | F.col("is_reopened"))
        .select(
            *ROW_KEY,
            "attributes",
            stamp_to_timestamp(F.col("opening.stamp")).alias("effective_ts"),
            F.col("opening.stamp").alias("opened_stamp"),
            "closed_stamp",
            F.lit(None).cast("timestamp_ntz").alias("primed_end"),
            "reopened_stamp",
            "opening.is_leading",
            "is_last",
            F.when(F.col("is_reopened"), F.col("next_stamp")).alias("absent_stamp"),
        )
    )


def continue_trace(trace: DataFrame, prior_versions: DataFrame) -> DataFrame:
    """Merge a trace with ``prior_versions``, which were open before the snapshot at their ``first_stamp``.

    Each prior version is compared independently with its key's leading version. If the attributes match, the
    two are merged; otherwise the prior version closes where the leading one starts. If there is no leading version,
    it closes at the first snapshot. Neither side is shuffled if both are bucketed by ``ENTITY_KEY``.
    """
    inherited_columns = ("effective_ts", "opened_stamp", "primed_end")
    prior = prior_versions.select(*ROW_KEY, F.struct("*").alias("heir"))
    # An equality would make the attributes a join key, and Spark would shuffle both sides by it.
    continues_prior = F.expr(
        "is_leading AND attributes >= heir.attributes AND attributes <= heir.attributes"
    )
    key_conditions = [F.col(name) == F.col(f"heir_{name}") for name in ENTITY_KEY]
    inherited_exprs = {
        name: F.when(F.isnull("heir"), F.col(name)).otherwise(F.col(f"heir.{name}"))
        for name in inherited_columns
    }
    # The stamp at which a key missing from the first snapshot reappears.
    reappeared_stamp = F.when(
        F.col("opened_stamp") > F.col("heir.first_stamp"), F.col("opened_stamp")
    )
    prefixed_prior = prior.toDF(*(f"heir_{name}" for name in ROW_KEY), "heir")
    continued = trace.join(
        prefixed_prior, [*key_conditions, continues_prior], "left"
    ).withColumns(
        inherited_exprs
        | {
            "reopened_stamp": F.least(
                "heir.reopened_stamp", reappeared_stamp, "reopened_stamp"
            )
        }
    )
    leading_versions = trace.filter("is_leading AND is_last").select(
        *ROW_KEY, "attributes", "opened_stamp"
    )
    closed = prior.join(leading_versions, list(ENTITY_KEY), "left").select(
        *ROW_KEY,
        *(
            f"heir.{name}"
            for name in ("attributes", *inherited_columns, "reopened_stamp")
        ),
        F.coalesce("opened_stamp", "heir.first_stamp").alias("closed_stamp"),
        F.lit(False).alias("is_leading"),
        (~F.col("attributes").eqNullSafe(F.col("heir.attributes"))).alias("is_last"),
        F.when(reappeared_stamp.isNotNull(), F.col("heir.first_stamp")).alias(
            "absent_stamp"
        ),
    )
    return continued.select(trace.columns).unionByName(
        closed.filter("is_last OR absent_stamp IS NOT NULL")
    )


def versions(trace: DataFrame) -> DataFrame:
    """Return one row per version, valid from ``effective_ts`` (inclusive) to ``discontinue_ts`` (exclusive)."""
    legacy_end = F.when(F.isnull("reopened_stamp"), F.col("primed_end"))
    end_exprs = {
        "discontinue_ts": F.coalesce(
            stamp_to_timestamp(F.col("closed_stamp")),
            legacy_end,
            timestamp_literal(OPEN_END),
        ),
        "reopened_stamp": F.when(
            F.col("primed_end").isNotNull(), F.col("reopened_stamp")
        ),
    }
    return (
        trace.filter("is_last")
        .withColumns(end_exprs)
        .select(*ROW_KEY, "attributes", *VERSION_COLUMNS)
    )


def get_reopened_versions(trace: DataFrame) -> DataFrame:
    """Return one row per reopening of a version, with the incorrect end it would have had without repair."""
    return trace.filter(F.col("absent_stamp").isNotNull()).select(
        *ROW_KEY,
        F.col("closed_stamp").alias("detected_stamp"),
        "effective_ts",
        stamp_to_timestamp(F.col("absent_stamp")).alias("discontinue_ts"),
    )


class ReplayPlan(NamedTuple):
    """A plan for reconciling stored history with the currently accepted bundles.

    ``restarts`` has one row per changed source, with its rollback stamp (``undo_from``) and the ``first_stamp``
    of the ``snapshots`` to apply afterwards. ``is_current`` marks a source's last applied snapshot, which
    equals its open rows. ``runs`` maps each run that stored the other snapshots' members to the first
    stamp to read. ``earliest_undone`` is the stamp of the oldest applied snapshot to roll back, if any.
    """

    restarts: DataFrame
    snapshots: DataFrame
    runs: dict[str, int]
    earliest_undone: int | None

    def rows(
        self, read_run_members: Callable[[str], DataFrame], scratch: Scratch
    ) -> DataFrame:
        """Parse the non-current snapshots from stored members that have a ``stamp``. No other files are read."""
        members = union_all(
            read_run_members(run).filter(F.col("stamp") >= stamp)
            for run, stamp in self.runs.items()
        )
        return snapshot_rows(
            members.drop("stamp"),
            self.snapshots.filter("NOT is_current"),
            scratch=scratch,
        )

    def current_rows(self, open_versions: DataFrame) -> DataFrame:
        """Rebuild the current snapshots from the open versions, removing duplicates seeded from legacy history."""
        deduplicated = open_versions.select(*ROW_KEY, "attributes").distinct()
        return deduplicated.join(self.snapshots.filter("is_current"), "source_cd").drop(
            "bundle"
        )

    def affected(self, history: DataFrame, is_open_row: Column) -> DataFrame:
        """Return versions that are open or were closed at or after ``undo_from``, joined to ``restarts``."""
        candidates = history.filter(
            is_open_row | (F.col("closed_stamp") >= F.lit(self.earliest_undone))
        )
        return candidates.join(self.restarts, "source_cd").filter(
            is_open_row | F.expr("closed_stamp >= undo_from")
        )


def mark_replay(validated_bundles: DataFrame) -> DataFrame:
    """Add ``undo_from`` to validated bundles that have a ``was_applied`` flag; null for unchanged sources.

    Each source is replayed from its last applied snapshot before the first change, whether that is a new
    day, a late-arriving day or a resend. Reprocessing that snapshot establishes which keys it actually
    contained, which cannot be derived from history once a missing key has been repaired.
    """
    source_window = Window.partitionBy("source_cd")
    is_accepted = F.col("verdict") == "accepted"
    stamp = F.col("stamp")
    first_change = F.min(F.when(is_accepted != F.col("was_applied"), stamp)).over(
        source_window
    )
    last_unchanged = F.max(
        F.when(is_accepted & (stamp < F.col("first_change")), stamp)
    ).over(source_window)
    undo_from = F.when(
        F.col("first_change").isNotNull(), F.coalesce(last_unchanged, F.lit(0))
    )
    return (
        validated_bundles.withColumn("first_change", first_change)
        .withColumn("undo_from", undo_from)
        .drop("first_change")
    )


def hold_rejected_sources(marked_bundles: DataFrame) -> DataFrame:
    """Flag a source as ``is_held`` and skip its replay if a rejected bundle would roll back applied days.

    This prevents an unexpected marker file or a corrupt resend from removing published data.
    """
    source_window = Window.partitionBy("source_cd")
    snapshot_date = F.col("snapshot_dt")
    first_rejected_date = F.min(
        F.when(F.col("verdict") == "rejected", snapshot_date)
    ).over(source_window)
    is_held = (
        first_rejected_date
        <= F.max(F.when(F.col("was_applied"), snapshot_date)).over(source_window)
    ).eqNullSafe(True)
    return marked_bundles.withColumn("is_held", is_held).withColumn(
        "undo_from", F.when(~F.col("is_held"), F.col("undo_from"))
    )


def plan_replay(marked_bundles: DataFrame) -> ReplayPlan | None:
    """Build a replay plan from the stored output of ``mark_replay``, or return None if there is nothing to replay.

    Each bundle's ``kept_in`` column must list the runs that stored its members.
    """
    is_accepted = F.col("verdict") == "accepted"
    applied_stamp = F.when(F.col("was_applied"), F.col("stamp"))
    last_applied = F.max(applied_stamp).over(Window.partitionBy("source_cd"))
    is_current = (
        F.expr("stamp = undo_from")
        & last_applied.eqNullSafe(F.col("stamp"))
        & is_accepted
    )
    replay_bundles = marked_bundles.filter("stamp >= undo_from").withColumn(
        "is_current", is_current
    )
    by_run = (
        replay_bundles.filter(is_accepted | F.col("was_applied"))
        .withColumn("run", F.explode("kept_in"))
        .groupBy("run")
    )
    first_stamp_to_parse = F.expr("min(stamp) FILTER (WHERE NOT is_current) AS stamp")
    runs = by_run.agg(
        first_stamp_to_parse, F.min(applied_stamp).alias("undone")
    ).collect()
    if not runs:
        return None
    first_stamp = F.min(F.when(is_accepted, F.col("stamp"))).alias("first_stamp")
    return ReplayPlan(
        restarts=replay_bundles.groupBy("source_cd", "undo_from").agg(first_stamp),
        snapshots=get_accepted_snapshots(replay_bundles, keep=["is_current"]),
        runs={row.run: row.stamp for row in runs if row.stamp is not None},
        earliest_undone=min(
            (row.undone for row in runs if row.undone is not None), default=None
        ),
    )


def roll_back_versions(affected_versions: DataFrame) -> DataFrame:
    """Restore the ``ReplayPlan.affected`` versions that were open before ``undo_from`` to their state at that time."""
    prior_versions = affected_versions.filter(
        "opened_stamp IS NULL OR opened_stamp < undo_from"
    )
    reopened_stamp = (
        "if(reopened_stamp <= undo_from, reopened_stamp, NULL) AS reopened_stamp"
    )
    return prior_versions.selectExpr(
        *ROW_KEY,
        "attributes",
        "effective_ts",
        "opened_stamp",
        "primed_end",
        reopened_stamp,
        "first_stamp",
    )


def _with_campaign(creatives: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add a ``campaign`` struct with the validity interval of the latest version of each creative's campaign."""
    latest_campaigns = campaigns.groupBy(
        "source_cd", CAMPAIGN.field("campaign_cd").alias("campaign_cd")
    ).agg(F.max(F.struct(*VALIDITY_COLUMNS)).alias("campaign"))
    keyed_creatives = creatives.withColumn("campaign_cd", CREATIVE.field("campaign_cd"))
    return keyed_creatives.join(
        splittable(latest_campaigns), ["source_cd", "campaign_cd"], "left"
    )


def compute_creative_alignment(history: DataFrame) -> DataFrame:
    """Return each open creative's start time, its open campaign's start time, and the later of the two."""
    open_versions = history.filter(is_open(F.col("discontinue_ts")))
    creatives = (
        CREATIVE.rows_of(open_versions)
        .select("source_cd", "business_key", "effective_ts")
        .distinct()
    )
    aligned_start = F.greatest("effective_ts", "campaign.effective_ts")
    return _with_campaign(creatives, CAMPAIGN.rows_of(open_versions)).select(
        "source_cd",
        "business_key",
        F.col("effective_ts").alias("original_effective_ts"),
        F.col("campaign.effective_ts").alias("campaign_effective_ts"),
        aligned_start.alias("effective_ts"),
        (aligned_start != F.col("effective_ts")).alias("moved"),
    )


def align_open_creatives(history: DataFrame) -> DataFrame:
    """Return the history with the start times of open creatives aligned as in ``compute_creative_alignment``."""
    is_open_creative = (F.col("dimension") == CREATIVE.name) & is_open(
        F.col("discontinue_ts")
    )
    creatives = _with_campaign(
        history.filter(is_open_creative),
        CAMPAIGN.rows_of(history).filter(is_open(F.col("discontinue_ts"))),
    )
    aligned = creatives.withColumn(
        "effective_ts", F.greatest("effective_ts", "campaign.effective_ts")
    )
    return history.filter(~is_open_creative).unionByName(
        aligned.select(*history.columns)
    )


def align_new_creatives(history: DataFrame) -> DataFrame:
    """Clamp the start of each snapshot-opened creative version to that of the campaign version open at the time.

    Only a campaign imported from a legacy system can start after a snapshot that contains it. A
    creative version that ends by the time its campaign starts was never valid and is dropped.
    """
    legacy_campaigns = CAMPAIGN.rows_of(history).filter(F.isnull("opened_stamp"))
    needs_alignment = (
        F.col("opened_stamp").isNotNull()
        & (F.col("campaign.effective_ts") > F.col("effective_ts"))
        & (F.col("campaign.discontinue_ts") > F.col("effective_ts"))
    ).eqNullSafe(True)
    creatives = (
        _with_campaign(CREATIVE.rows_of(history), legacy_campaigns)
        .filter(
            ~needs_alignment
            | (F.col("campaign.effective_ts") < F.col("discontinue_ts"))
        )
        .withColumn(
            "effective_ts",
            F.when(needs_alignment, F.col("campaign.effective_ts")).otherwise(
                F.col("effective_ts")
            ),
        )
    )
    return history.filter(F.col("dimension") != CREATIVE.name).unionByName(
        creatives.select(*history.columns)
    )


def filter_numeric_id_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep campaigns whose ``campaign_id`` column matches the numeric format used by events, and cast it to bigint."""
    numeric_campaigns = campaigns.filter(
        matches_fully(F.col("campaign_id"), "[1-9][0-9]{0,17}")
    )
    return numeric_campaigns.withColumn(
        "campaign_id", F.col("campaign_id").try_cast("bigint")
    ).drop("campaign_cd")


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, stamps: DataFrame
) -> DataFrame:
    """Merge one full snapshot per source into a history table with named columns.

    An open row stays open if it matches a ``snapshot`` row on all snapshot columns, and is closed
    otherwise. Unmatched snapshot rows are inserted as open versions. Only the sources in ``stamps``
    change. If the history has multiple open rows for a key, each is compared independently.
    """
    is_open_row = is_open(F.col("discontinue_ts"))
    # Structs compare nulls as equal.
    content = F.struct(*snapshot.columns).alias("content")
    existing = history.filter(is_open_row).select(content, *VALIDITY_COLUMNS)
    incoming = snapshot.select(content, F.lit(True).alias("is_delivered"))
    snapshot_ts = stamp_to_timestamp(F.col("stamp"))
    end_ts = F.when(
        F.isnull("is_delivered") & F.col("stamp").isNotNull(), snapshot_ts
    ).otherwise(F.col("discontinue_ts"))
    compared = existing.join(incoming, "content", "left").select(
        "content.*", *VALIDITY_COLUMNS, "is_delivered"
    )
    updated = compared.join(stamps, "source_cd", "left").withColumn(
        "discontinue_ts", end_ts
    )
    unmatched = incoming.join(
        existing.select("content").distinct(), "content", "left_anti"
    ).select("content.*")
    inserted = unmatched.join(stamps, "source_cd").withColumns(
        {"effective_ts": snapshot_ts, "discontinue_ts": timestamp_literal(OPEN_END)}
    )
    return union_all(
        df.select(*history.columns)
        for df in (history.filter(~is_open_row), updated, inserted)
    )


def is_expired(as_of: date, months: int = RETENTION_MONTHS) -> Column:
    """Return a predicate for versions closed more than ``months`` calendar months before ``as_of``."""
    return (
        F.col("discontinue_ts")
        < F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")
    ).eqNullSafe(True)


def parse_history_files(members: DataFrame) -> ParseResult:
    """Parse legacy caret-delimited ``<dimension>.txt`` files, using the bundle name as ``source_cd``."""
    dimension = translate_value(
        F.col("member"), {f"{dim.name}.txt": dim.name for dim in DIMENSIONS}
    )
    files = members.withColumn("dimension", dimension).filter(
        F.col("dimension").isNotNull()
    )
    field_count = translate_value(
        F.col("dimension"),
        {dim.name: len(dim.fields + VALIDITY_COLUMNS) for dim in DIMENSIONS},
    )
    start_ts, end_ts = (
        parse_timestamp(F.try_element_at("fields", F.lit(index))) for index in (-2, -1)
    )
    parse_error = F.when(F.size("fields") != field_count, WRONG_FIELD_COUNT).when(
        F.isnull("effective_ts") | F.isnull("discontinue_ts"),
        "validity is not a pair of timestamps",
    )
    lines = (
        split_plain_lines(files, "^")
        .select("*", evaluate_once(effective_ts=start_ts, discontinue_ts=end_ts))
        .withColumn("fault", parse_error)
    )
    return ParseResult(
        rows=lines.filter(F.isnull("fault")).select(
            F.col("bundle").alias("source_cd"),
            "dimension",
            *build_key_and_attributes(F.col("dimension"), F.col("fields")),
            *VALIDITY_COLUMNS,
            *(
                F.lit(None).cast("bigint").alias(name)
                for name in LINEAGE_COLUMNS
                if name != "primed_end"
            ),
            F.when(is_open(F.col("discontinue_ts")), F.col("discontinue_ts")).alias(
                "primed_end"
            ),
        ),
        bad_lines=lines.filter(F.col("fault").isNotNull()).select(
            "bundle", "member", "line_no", "line", "fault"
        ),
    )
