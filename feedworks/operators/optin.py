"""Derive each agency's vendor opt-ins from a log of add and delete rules.

A rule specifies a region, a country or ``**``, and an agency or ``**``. Rather than test every rule
against every agency, each agency is expanded to the four *targets* that can match it, which makes
wildcard matching a single equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import normalize_code
from feedworks.operators.joins import broadcast_if_small, splittable, block_salted_join
from feedworks.operators.ordering import distinct_dates_array

WILDCARD = "**"
ADD, DELETE = "A", "D"
VENDOR_LIMIT = 200

RULE_KEY = ("file_id", "line_id")
TARGET_KEY = ("customer_id", "region_cd", "target_country", "target_agency")
VENDOR_KEY = ("vendor_type_cd", "vendor_cd")
AGENCY_KEY = ("customer_id", "agency_cd")
# The only columns that determine which rules cover an agency.
LOCATION_COLUMNS = (*AGENCY_KEY, "region_cd", "country_cd")
LIST_KEY = (*AGENCY_KEY, *VENDOR_KEY)
DETAIL_KEY = (*RULE_KEY, "agency_cd")

DETAIL_COLUMNS = (
    *RULE_KEY,
    "agency_cd",
    "customer_id",
    *VENDOR_KEY,
    "action_cd",
    "scope",
)
DETAIL_SCHEMA = """
    file_id bigint, line_id bigint, agency_cd string, customer_id bigint, vendor_type_cd string,
    vendor_cd string, action_cd string, scope string"""
LOCATION_SCHEMA = (
    "customer_id bigint, agency_cd string, region_cd string, country_cd string"
)
LIST_SCHEMA = """
    customer_id bigint, agency_cd string, vendor_type_cd string, vendor_cd string, file_id bigint, line_id bigint"""


def get_master_as_of(
    agency_master: DataFrame, snapshot_date: date | Column
) -> DataFrame:
    """Return the full agency master snapshot for ``snapshot_date``."""
    return agency_master.filter(F.col("snapshot_dt") == snapshot_date)


def clean_rules(rule_log: DataFrame) -> DataFrame:
    """Trim and upper-case the codes of every logged rule."""
    renamed = rule_log.withColumnsRenamed(
        {"country_cd": "target_country", "agency_cd": "target_agency"}
    )
    code_columns = (*TARGET_KEY[1:], *VENDOR_KEY, "action_cd")
    return renamed.select(
        *RULE_KEY,
        "customer_id",
        *(normalize_code(F.col(name)).alias(name) for name in code_columns),
    )


def _has_action() -> Column:
    return F.col("action_cd").isin(ADD, DELETE)


def get_active_rules(rule_log: DataFrame) -> DataFrame:
    """Return the cleaned rules that have an add or delete action."""
    return clean_rules(rule_log).filter(_has_action())


def build_coverage(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per agency and matching target. Only ``**`` matches a null country."""
    targets = (
        F.struct(country.alias("target_country"), agency.alias("target_agency"))
        for country in (F.col("country_cd"), F.lit(WILDCARD))
        for agency in (F.col("agency_cd"), F.lit(WILDCARD))
    )
    coverage = master.select(
        *keep, "customer_id", "region_cd", F.inline(F.array(*targets)), "agency_cd"
    )
    return coverage.dropna(subset=list(TARGET_KEY)).distinct()


def match_rules(rules: DataFrame, coverage: DataFrame) -> DataFrame:
    """Join cleaned rules to ``build_coverage`` output and add each rule's ``scope``."""
    scope = (
        F.when(F.col("target_agency") != WILDCARD, "agency")
        .when(F.col("target_country") != WILDCARD, "country")
        .otherwise("region")
    )
    return block_salted_join(rules, coverage, TARGET_KEY).withColumn("scope", scope)


def expand_rules(rule_log: DataFrame, master: DataFrame) -> DataFrame:
    """Expand each rule into one detail row per agency that it covers."""
    return match_rules(
        get_active_rules(rule_log).distinct(), build_coverage(master)
    ).select(*DETAIL_COLUMNS)


def get_latest_rule(rules: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ID and action of the latest rule per ``key``, ordered by file and then line."""
    return (
        rules.groupBy(*key)
        .agg(F.max(F.struct(*RULE_KEY, "action_cd")).alias("last"))
        .select(*key, "last.*")
    )


def get_latest_target_rules(rule_log: DataFrame) -> DataFrame:
    """Return the latest rule for each target and vendor. Supports streaming.

    Earlier rules can never take effect, so they are dropped before wildcard expansion.
    """
    return get_latest_rule(get_active_rules(rule_log), (*TARGET_KEY, *VENDOR_KEY))


def resolve_effective_rules(latest_rules: DataFrame, master: DataFrame) -> DataFrame:
    """Select the latest rule per agency and vendor from ``get_latest_target_rules`` output, regardless of scope."""
    return get_latest_rule(match_rules(latest_rules, build_coverage(master)), LIST_KEY)


def get_added_vendors(effective_rules: DataFrame) -> DataFrame:
    """Return the vendor list rows whose effective rule has an add action."""
    return effective_rules.filter(F.col("action_cd") == ADD).select(
        *LIST_KEY, *RULE_KEY
    )


def build_vendor_list(rule_log: DataFrame, master: DataFrame) -> DataFrame:
    """Return each agency's current vendors, with the rule that added each one."""
    return get_added_vendors(
        resolve_effective_rules(get_latest_target_rules(rule_log), master)
    )


def find_over_limit_agencies(
    vendor_list: DataFrame, limit: int = VENDOR_LIMIT
) -> DataFrame:
    """Return the agencies that exceed the outbound list's vendor limit."""
    counts = vendor_list.groupBy(*AGENCY_KEY).agg(
        F.count("*").alias("vendor_count"),
        (F.count("*") - limit).alias("excess"),
        F.max("file_id").alias("last_file_id"),
    )
    return counts.filter(F.col("excess") > 0)


def flag_blocked(df: DataFrame, over_limit_agencies: DataFrame) -> DataFrame:
    """Add ``extract_blocked``: true for every customer with an agency in ``over_limit_agencies``."""
    blocked_customers = over_limit_agencies.select(
        "customer_id", F.lit(True).alias("extract_blocked")
    ).distinct()
    is_blocked = F.isnotnull("extract_blocked").alias("extract_blocked")
    return df.join(broadcast_if_small(blocked_customers), "customer_id", "left").select(
        *df.columns, is_blocked
    )


def vendor_extract(vendor_list: DataFrame, limit: int = VENDOR_LIMIT) -> DataFrame:
    """Build a sorted, comma-separated vendor list per agency and vendor type, excluding blocked customers.

    Blocked customers are filtered out before aggregation, so no collected list exceeds ``limit``.
    """
    unblocked = flag_blocked(
        vendor_list, find_over_limit_agencies(vendor_list, limit)
    ).filter(~F.col("extract_blocked"))
    return unblocked.groupBy(*AGENCY_KEY, "vendor_type_cd").agg(
        F.array_join(F.sort_array(F.collect_list("vendor_cd")), ",").alias(
            "vendor_list"
        ),
        F.count("*").alias("vendor_count"),
    )


def compute_membership_delta(
    rule_log: DataFrame, agency_master: DataFrame
) -> DataFrame:
    """Return the rule-agency matches gained ('add') or lost ('delete') between consecutive master snapshots.

    The snapshots are diffed first, so rules are expanded only over the few agencies that changed.
    """
    coverage = build_coverage(agency_master, keep=["snapshot_dt"]).withColumn(
        "days", distinct_dates_array(agency_master, "snapshot_dt")
    )
    snapshot_position = F.array_position("days", F.col("snapshot_dt")).cast("int")
    # Each coverage row counts +1 on its own snapshot date and -1 on the next, so unchanged rows cancel out.
    signed_entries = F.array(
        F.struct(
            F.when(snapshot_position > 1, F.col("snapshot_dt")).alias("snapshot_dt"),
            F.lit(1).alias("sign"),
        ),
        F.struct(
            F.get("days", snapshot_position).alias("snapshot_dt"),
            F.lit(-1).alias("sign"),
        ),
    )
    coverage_changes = (
        coverage.select(*TARGET_KEY, "agency_cd", F.inline(signed_entries))
        .dropna(subset="snapshot_dt")
        .groupBy(*TARGET_KEY, "agency_cd", "snapshot_dt")
        .agg(_change_type(F.sum("sign")))
        .dropna(subset="change")
    )
    return match_rules(get_active_rules(rule_log).distinct(), coverage_changes).select(
        "snapshot_dt",
        *RULE_KEY,
        "agency_cd",
        "change",
        "customer_id",
        "scope",
        *VENDOR_KEY,
        "action_cd",
    )


def _change_type(net_change: Column) -> Column:
    return F.when(net_change > 0, "add").when(net_change < 0, "delete").alias("change")


def places(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distinct agency locations, ignoring names and load times."""
    return master.select(*keep, *LOCATION_COLUMNS).distinct()


def build_placeholder_locations(df: DataFrame) -> DataFrame:
    """Give the agencies in ``df`` placeholder locations that match no snapshot, so all are detected as changed."""
    return places(
        df.withColumns(dict.fromkeys(("region_cd", "country_cd"), F.lit(WILDCARD)))
    )


def find_changed_agencies(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return the agencies that were added, removed or relocated between two master snapshots."""
    location_counts = (
        places(old_master).union(places(new_master)).groupBy(*LOCATION_COLUMNS).count()
    )
    return location_counts.filter("count = 1").select(*AGENCY_KEY).dropna().distinct()


def _filter_to_agencies(
    agencies: DataFrame, rule_log: DataFrame, master: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rules and master rows relevant to ``agencies``. Other rules are dropped before any shuffle."""
    filtered_master = master.join(agencies, list(AGENCY_KEY), "left_semi")
    regions = broadcast_if_small(
        filtered_master.select(
            "customer_id", F.col("region_cd").alias("region")
        ).distinct()
    )
    rules_with_region = rule_log.withColumn(
        "region", normalize_code(F.col("region_cd"))
    )
    return (
        rules_with_region.join(regions, ["customer_id", "region"], "left_semi").drop(
            "region"
        ),
        filtered_master,
    )


def compute_detail_changes(
    details: DataFrame, rule_log: DataFrame, master: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return the rows to 'add' to or 'delete' from the stored ``details`` of the given ``agencies``."""
    expected = expand_rules(*_filter_to_agencies(agencies, rule_log, master))
    stored = details.select(*DETAIL_COLUMNS)
    signed = expected.withColumn("sign", F.lit(1)).unionByName(
        stored.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(*DETAIL_COLUMNS)
        .agg(_change_type(F.min("sign") + F.max("sign")))
        .dropna(subset="change")
    )


def get_latest_changes(delta: DataFrame) -> DataFrame:
    """Return each detail's latest ``change`` and ``snapshot_dt`` from multi-day ``compute_membership_delta`` output."""
    by_detail = delta.groupBy(*DETAIL_COLUMNS)
    return by_detail.agg(F.max(F.struct("snapshot_dt", "change")).alias("last")).select(
        *DETAIL_COLUMNS, "last.*"
    )


def recompute_vendor_list(
    vendor_list: DataFrame, rule_log: DataFrame, master: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Recompute the vendor list for the given ``agencies``, leaving all other rows unchanged."""
    recomputed = build_vendor_list(*_filter_to_agencies(agencies, rule_log, master))
    return vendor_list.join(agencies, list(AGENCY_KEY), "left_anti").unionByName(
        recomputed
    )


def merge_new_details(vendor_list: DataFrame, new_details: DataFrame) -> DataFrame:
    """Merge ``new_details`` into the list without rereading old rules. The new rules must be later than all of them."""
    effective_rules = get_latest_rule(new_details, LIST_KEY)
    return vendor_list.join(effective_rules, list(LIST_KEY), "left_anti").unionByName(
        get_added_vendors(effective_rules)
    )


def compare_lists(old_list: DataFrame, new_list: DataFrame) -> DataFrame:
    """Diff two vendor lists, labelling each row 'added', 'removed' or 'kept' and including its current rule."""
    old_keys = old_list.select(*LIST_KEY, F.lit(True).alias("was_listed"))
    change = (
        F.when(F.isnull("was_listed"), "added")
        .when(F.isnull("file_id"), "removed")
        .otherwise("kept")
    )
    return new_list.join(old_keys, list(LIST_KEY), "full").select(
        *LIST_KEY, *RULE_KEY, change.alias("change")
    )


def summarize_rule_effects(rule_log: DataFrame, master: DataFrame) -> DataFrame:
    """For each logged rule, count the agencies it matches and those for which it is the effective rule.

    Matches are counted per target, so the full expansion is never built.
    """
    target_counts = (
        build_coverage(master).groupBy(*TARGET_KEY).agg(F.count("*").alias("agencies"))
    )
    effective_rules = resolve_effective_rules(get_latest_target_rules(rule_log), master)
    effective_counts = effective_rules.groupBy(*RULE_KEY).agg(
        F.count("*").alias("agencies_decided")
    )
    rule_counts = (
        clean_rules(rule_log)
        .distinct()
        .join(splittable(target_counts), list(TARGET_KEY), "left")
        .join(effective_counts, list(RULE_KEY), "left")
        .select(
            *RULE_KEY,
            "customer_id",
            F.zeroifnull(F.when(_has_action(), F.col("agencies"))).alias(
                "agencies_matched"
            ),
            F.zeroifnull("agencies_decided").alias("agencies_decided"),
        )
    )
    status = F.when(F.col("agencies_matched") == 0, "unmatched").when(
        F.col("agencies_decided") == 0, "overridden"
    )
    return rule_counts.withColumn("status", status.otherwise("effective"))
