"""Register, validate and parse an ad server's full daily snapshots into dimension rows.

A snapshot is a bundle ``<source>_<env>_<yyyyMMddHHmmss>_REFERENCE.tar.gz`` of ten text files, each with a sidecar
containing its expected row count. Windows partitioned by source operate on one row per bundle, never on its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.functions.parsing import parse_compact_timestamp
from feedworks.functions.text import (
    count_line_ends,
    field_at,
    matches_fully,
    translate_value,
    trim_space,
    to_yn_flag,
)
from feedworks.operators.dimensions import (
    CATEGORIES,
    CREATIVE,
    DELIMITER,
    DIMENSIONS,
    Dimension,
    build_key_and_attributes,
)
from feedworks.operators.joins import block_salted_join
from feedworks.scratch import Scratch
from feedworks.sources.delimited import WRONG_FIELD_COUNT, split_plain_lines

MARKER_SUFFIX = ".tag"
SIDECAR_SUFFIX = ".aud"

_BUNDLE_NAME_PATTERN = r"\A([^_]+)_[^_]+_([0-9]{14})_REFERENCE\.tar\.gz\z"

# The three files that are combined into the creative dimension, and their fields.
_CREATIVE_MEMBERS = {
    "Creative.txt": ("creative_id", "campaign_cd", "creative_name", "click_url"),
    "CampaignSite.txt": ("campaign_cd", "site_cd", "page_cd"),
    "CreativePosition.txt": ("creative_id", "position_cd"),
}
# The files that are joined to creatives, and the join key for each.
_CREATIVE_JOIN_KEYS = {
    "CreativePosition.txt": "creative_id",
    "CampaignSite.txt": "campaign_cd",
}
_DIRECT_MEMBERS = {
    dimension.member: dimension for dimension in DIMENSIONS if dimension.member
}
REQUIRED_MEMBERS = {
    member: dimension.fields for member, dimension in _DIRECT_MEMBERS.items()
} | _CREATIVE_MEMBERS


def stamp_to_timestamp(stamp: Column) -> Column:
    """Convert a numeric ``yyyyMMddHHmmss`` stamp to a timestamp."""
    return F.to_timestamp_ntz(
        F.lpad(stamp.cast("string"), 14, "0"), F.lit("yyyyMMddHHmmss")
    )


def _bundle_order_window() -> WindowSpec:
    """Return a per-source window ordered so that the bundle taking precedence on each day comes last."""
    return Window.partitionBy("source_cd").orderBy("stamp", F.desc("bundle"))


def _strip_suffix(name: Column, suffix: str) -> Column:
    return F.when(
        name.endswith(suffix), F.left(name, F.length(name) - len(suffix))
    ).otherwise(name)


def parse_bundle_names(bundles: DataFrame) -> DataFrame:
    """Parse ``source_cd``, ``stamp`` and ``snapshot_dt`` from ``bundle``, dropping rows with invalid names."""
    source, stamp_str = (
        F.regexp_extract("bundle", _BUNDLE_NAME_PATTERN, group) for group in (1, 2)
    )
    parsed_columns = evaluate_once(
        source_cd=source,
        stamp=stamp_str.try_cast("bigint"),
        snapshot_dt=parse_compact_timestamp(stamp_str).cast("date"),
    )
    return bundles.select("*", parsed_columns).filter(F.col("snapshot_dt").isNotNull())


def _is_superseded() -> Column:
    return (
        F.lead("snapshot_dt")
        .over(_bundle_order_window())
        .eqNullSafe(F.col("snapshot_dt"))
    )


def snapshot_ledger(files: DataFrame) -> DataFrame:
    """Match archives to their markers by ``file_name``, flag superseded bundles and give the rest an apply order."""
    is_marker = F.col("file_name").endswith(MARKER_SUFFIX)
    status = (
        F.when(F.bool_and(is_marker), "no_data")
        .when(F.bool_or(is_marker), "ready")
        .otherwise("no_marker")
    )
    bundles = files.groupBy(
        _strip_suffix(F.col("file_name"), MARKER_SUFFIX).alias("bundle")
    ).agg(status.alias("status"))
    is_daily_latest = F.col("duplicate_reference_ind") == "N"
    return (
        parse_bundle_names(bundles)
        .select("bundle", "source_cd", "stamp", "snapshot_dt", "status")
        .withColumn("duplicate_reference_ind", to_yn_flag(_is_superseded()))
        .withColumn(
            "apply_order",
            F.when(
                is_daily_latest,
                F.count_if(is_daily_latest).over(_bundle_order_window()),
            ).cast("int"),
        )
    )


def check_sidecar_row_counts(members: DataFrame) -> DataFrame:
    """Validate each ``.txt`` member's row count against its sidecar.

    The sender counts line terminators and subtracts one for the header, so empty lines are counted
    and a file truncated within its last line is one row short.
    """
    is_sidecar = F.col("member").endswith(SIDECAR_SUFFIX)
    count_text = trim_space(F.col("content"))
    member_counts = members.select(
        "bundle",
        _strip_suffix(F.col("member"), SIDECAR_SUFFIX).alias("member"),
        is_sidecar.alias("is_sidecar"),
        F.when(~is_sidecar, count_line_ends(F.col("content"))).alias("line_ends"),
        F.when(
            is_sidecar & matches_fully(count_text, "[0-9]{1,18}"),
            count_text.try_cast("bigint"),
        ).alias("stated"),
    )
    row_count = F.sum("line_ends") - 1
    expected_count = F.max("stated")
    status = (
        F.when(~F.bool_or("is_sidecar"), "no_sidecar")
        .when(expected_count.isNull(), "bad_sidecar")
        .when(row_count == expected_count, "ok")
        .otherwise("mismatch")
    )
    return (
        member_counts.filter(F.col("member").endswith(".txt"))
        .groupBy("bundle", "member")
        .agg(
            row_count.alias("row_count"),
            expected_count.alias("expected_count"),
            status.alias("status"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def count_bundle_errors(members: DataFrame) -> DataFrame:
    """Count each bundle's ``missing_members`` and ``sidecar_faults``."""
    sidecar_results = check_sidecar_row_counts(members).select(
        "bundle", "member", "status"
    )
    all_bundles = sidecar_results.unionByName(
        members.select("bundle"), allowMissingColumns=True
    )
    return all_bundles.groupBy("bundle").agg(
        (len(REQUIRED_MEMBERS) - F.count_if(F.col("member").isin(*REQUIRED_MEMBERS)))
        .cast("int")
        .alias("missing_members"),
        F.count_if(F.col("status") != "ok").cast("int").alias("sidecar_faults"),
    )


def with_validation_status(bundles: DataFrame) -> DataFrame:
    """Add a ``verdict`` to bundles with parsed names and error counts. Null counts indicate an unreadable bundle.

    Snapshots must be applied in order, so those after a 'rejected' one are marked 'waiting'.
    """
    is_valid = (F.col("missing_members") + F.col("sidecar_faults")).eqNullSafe(0)
    initial_status = F.when(_is_superseded(), "superseded").when(~is_valid, "rejected")
    is_blocked = F.bool_or(F.col("verdict") == "rejected").over(_bundle_order_window())
    final_status = F.coalesce(
        "verdict", F.when(is_blocked, "waiting").otherwise("accepted")
    )
    return bundles.withColumn("verdict", initial_status).withColumn(
        "verdict", final_status
    )


def validate_bundles(members: DataFrame) -> DataFrame:
    """Validate unpacked ``members`` and return one row per bundle with its ``verdict``."""
    return with_validation_status(parse_bundle_names(count_bundle_errors(members)))


def get_accepted_snapshots(
    validated_bundles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return accepted bundles with their per-source ``sequence`` and the next bundle's stamp as ``next_stamp``."""
    return validated_bundles.filter(F.col("verdict") == "accepted").select(
        "bundle",
        "source_cd",
        "stamp",
        F.row_number().over(_bundle_order_window()).alias("sequence"),
        F.lead("stamp").over(_bundle_order_window()).alias("next_stamp"),
        *keep,
    )


def _snapshot_columns(snapshots: DataFrame) -> list[str]:
    return [name for name in snapshots.columns if name != "bundle"]


def flatten_creatives(
    members: DataFrame, snapshots: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Left join each creative in ``snapshots`` to its positions and its campaign's sites.

    The result is deduplicated and includes every ``snapshots`` column except ``bundle``. The parsed lines are
    materialized first because each salted join reads its inputs twice: to size its blocks, then to join them.
    """
    files = members.filter(F.col("member").isin(*_CREATIVE_MEMBERS)).join(
        snapshots, "bundle"
    )
    parsed = split_plain_lines(files, DELIMITER).filter(_has_all_fields())
    distinct_lines = parsed.select(
        *_snapshot_columns(snapshots), "member", "fields"
    ).distinct()
    all_lines = (scratch or Scratch(members.sparkSession)).keep(
        distinct_lines, partition_by="member"
    )
    snapshot_key = ["source_cd", "stamp"]

    def select_member_rows(member: str, passthrough_columns: list[str]) -> DataFrame:
        field_names = _CREATIVE_MEMBERS[member]
        values = (
            field_at(F.col("fields"), index).alias(name)
            for index, name in enumerate(field_names)
        )
        return all_lines.filter(F.col("member") == member).select(
            *passthrough_columns, *values
        )

    creatives = select_member_rows("Creative.txt", _snapshot_columns(snapshots))
    for member, join_key in _CREATIVE_JOIN_KEYS.items():
        creatives = block_salted_join(
            creatives,
            select_member_rows(member, snapshot_key),
            [join_key, *snapshot_key],
            keep_unmatched=True,
        )
    return creatives.select(*_snapshot_columns(snapshots), *CREATIVE.fields)


def _has_all_fields() -> Column:
    field_counts = {member: len(fields) for member, fields in REQUIRED_MEMBERS.items()}
    return F.size("fields") == translate_value(F.col("member"), field_counts)


def find_malformed_lines(members: DataFrame) -> DataFrame:
    """The lines of the required members that have a wrong field count."""
    lines = split_plain_lines(
        members.filter(F.col("member").isin(*REQUIRED_MEMBERS)), DELIMITER
    )
    malformed_lines = lines.filter(~_has_all_fields())
    return malformed_lines.select(
        "bundle", "member", "line_no", "line", F.lit(WRONG_FIELD_COUNT).alias("fault")
    )


def snapshot_rows(
    members: DataFrame,
    snapshots: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Parse ``snapshots`` into one row per snapshot, dimension and business key.

    Duplicate keys are resolved by taking the maximum ``attributes``; ``is_conflict`` flags duplicates that differ.
    The result includes every ``snapshots`` column except ``bundle``.
    """
    passthrough_columns = _snapshot_columns(snapshots)
    dimension_names = {
        member: dimension.name for member, dimension in _DIRECT_MEMBERS.items()
    }
    selected_members = [
        dimension.member for dimension in dimensions if dimension.member
    ]
    files = members.filter(F.col("member").isin(selected_members)).join(
        snapshots, "bundle"
    )
    lines = split_plain_lines(
        files.withColumn(
            "dimension", translate_value(F.col("member"), dimension_names)
        ),
        DELIMITER,
    )
    fields = F.when(
        F.col("dimension") == CATEGORIES.name, _repair_category_timestamps()
    ).otherwise(F.col("fields"))
    rows = lines.filter(_has_all_fields()).select(
        *passthrough_columns,
        "dimension",
        *build_key_and_attributes(F.col("dimension"), fields),
    )
    if CREATIVE in dimensions:
        rows = rows.unionByName(
            CREATIVE.to_keyed(flatten_creatives(members, snapshots, scratch))
        )
    return (
        rows.groupBy("business_key", "dimension", *passthrough_columns)
        .agg(
            F.max("attributes").alias("attributes"),
            (F.min("attributes") != F.max("attributes")).alias("is_conflict"),
        )
        .select(
            *passthrough_columns,
            "dimension",
            "business_key",
            "attributes",
            "is_conflict",
        )
    )


def _repair_category_timestamps() -> Column:
    """Restore the colons in a category line's two trailing timestamps, which the ad server writes with dots."""
    fields = [F.get("fields", index) for index in range(len(CATEGORIES.fields))]
    return F.array(
        *fields[:-2], *(F.translate(field, ".", ":") for field in fields[-2:])
    )
