"""Queries on customer rule files, the rule log and the vendor list derived from it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import optin, rule_files
from feedworks.operators.rule_files import FILE_KEY
from feedworks.plans import optin as jobs
from feedworks.plans.optin_cycle import run_cycle
from feedworks.plans.priming import load_static_tables
from feedworks.queries import RUN_DATE
from feedworks.scratch import Scratch, new_warehouse
from feedworks.sources import archives
from feedworks.sources.tables import read_staged, read_table


def _new_store(spark: SparkSession) -> jobs.OptinStore:
    return jobs.OptinStore(spark, new_warehouse(spark))


def _master(spark: SparkSession, folder: str, day: date) -> DataFrame:
    return optin.get_master_as_of(read_table(spark, folder, "agency_master"), day)


def _read_static_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rule_files.parse_static_files(read_staged(spark, folder, "static")).rows


def _read_rule_records(spark: SparkSession, folder: str) -> DataFrame:
    return rule_files.read_records(read_staged(spark, folder, "rules"))


def optin_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load zipped rule files into the existing rule log, and return the new vendor list with blocked-extract flags."""
    store = _new_store(spark)
    store.adopt_log(read_table(spark, folder, "optin_rules"))
    bundles, agency_master = (
        read_table(spark, folder, name) for name in ("bundle_files", "agency_master")
    )
    jobs.load_rule_files(
        bundles, _read_static_rows(spark, folder), agency_master, store, run_date
    )
    return optin.flag_blocked(
        store.vendor_list.read(),
        optin.find_over_limit_agencies(store.vendor_list.read()),
    )


def optin_refresh(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the prior day's state with the ``run_date`` agency master. Return added, removed and retained vendors."""
    store = _new_store(spark)
    rule_log = read_table(spark, folder, "optin_rules")
    jobs.rebuild_state(rule_log, _master(spark, folder, run_date - timedelta(1)), store)
    old_list = Scratch(spark).keep(store.vendor_list.read())
    jobs.refresh(rule_log, read_table(spark, folder, "agency_master"), store, run_date)
    new_list = store.vendor_list.read()
    return optin.flag_blocked(
        optin.compare_lists(old_list, new_list),
        optin.find_over_limit_agencies(new_list),
    )


def optin_daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Load and refresh on every date of the agency master. Return when each vendor was listed and first sent."""
    store = _new_store(spark)
    store.adopt_log(read_table(spark, folder, "optin_rules"))
    bundles, agency_master = (
        read_table(spark, folder, name) for name in ("bundle_files", "agency_master")
    )
    run_cycle(bundles, _read_static_rows(spark, folder), agency_master, store)
    return store.periods.read()


def optin_static_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the customer, region, owner code and vendor type reference tables, and return their rows."""
    store = _new_store(spark)
    load_static_tables(read_staged(spark, folder, "static"), store, run_date)
    return store.static_rows()


def delivery_ledger(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List completed zip deliveries with their member files and the customer who sent each."""
    deliveries = rule_files.find_completed_deliveries(
        read_table(spark, folder, "bundle_files")
    )
    members = archives.readable_members(archives.unpack_zips(deliveries))
    return rule_files.delivery_ledger(
        deliveries, members, _master(spark, folder, run_date)
    )


def zip_lines(spark: SparkSession, folder: str, run_date: date = RUN_DATE) -> DataFrame:
    """Return the numbered lines of all zip members. Unreadable archives are recorded as findings."""
    unpacked = archives.unpack_zips(read_table(spark, folder, "bundle_files"))
    _new_store(spark).load_findings.record(
        archives.unreadable_archives(unpacked), run_date
    )
    return archives.member_lines(archives.readable_members(unpacked)).drop("terminated")


def rule_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each rule file's type and name, and parse the owner code and file type from the name."""
    validated_files = rule_files.validate_file_names(
        read_staged(spark, folder, "rules")
    )
    return validated_files.select(
        *FILE_KEY, "file_name", "name_status", "owner_cd", "file_type"
    )


def rule_header_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all format errors in rule file headers."""
    return rule_files.format_errors(
        _read_rule_records(spark, folder).filter(F.col("line_id") == 0)
    ).drop("line_id")


def rule_row_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all format errors in rule file data rows, with the line number and field."""
    return rule_files.format_errors(
        _read_rule_records(spark, folder).filter(F.col("line_id") > 0)
    )


def stage_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw data rows of well-formed rule files, with line numbers."""
    return rule_files.get_well_formed_lines(_read_rule_records(spark, folder))


def rule_reference_errors(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find staged rules referencing an owner, region, country, agency or vendor type not defined for their customer."""
    lines = stage_rule_lines(spark, folder)
    return rule_files.reference_errors(
        lines, _read_static_rows(spark, folder), _master(spark, folder, run_date)
    )


def _validate_rule_files(
    spark: SparkSession, folder: str, run_date: date
) -> jobs.ValidationResult:
    return jobs.validate_files(
        read_staged(spark, folder, "rules"),
        _read_static_rows(spark, folder),
        _master(spark, folder, run_date),
        read_table(spark, folder, "optin_rules"),
        Scratch(spark),
    )


def rule_file_verdicts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each rule file's validation result: the assigned file ID if accepted, otherwise the reason."""
    return _validate_rule_files(spark, folder, run_date).verdicts.select(
        *FILE_KEY, "verdict", "error_count", "data_rows", "file_id"
    )


def rule_error_report(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customer-facing report of all errors in rejected rule files, with suggested fixes."""
    return _validate_rule_files(spark, folder, run_date).errors


def expand_rules(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Expand each logged rule to the agencies it matches."""
    return optin.expand_rules(
        read_table(spark, folder, "optin_rules"), _master(spark, folder, run_date)
    )


def last_action_wins(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each agency's current vendors: those whose latest matching rule is an add."""
    return optin.build_vendor_list(
        read_table(spark, folder, "optin_rules"), _master(spark, folder, run_date)
    )


def vendor_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find agencies that exceed the outbound list's vendor limit."""
    return optin.find_over_limit_agencies(last_action_wins(spark, folder))


def vendor_list_extract(
    spark: SparkSession, folder: str, *, write_extract: bool = True
) -> DataFrame:
    """Return the outbound vendor lists, excluding customers blocked by the vendor limit."""
    vendor_list = Scratch(spark).keep(last_action_wins(spark, folder))
    return jobs.publish_extract(vendor_list, _new_store(spark), enabled=write_extract)


def membership_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule-to-agency matches added or removed each day by changes to the agency master."""
    return optin.compute_membership_delta(
        read_table(spark, folder, "optin_rules"),
        read_table(spark, folder, "agency_master"),
    )


def rule_effect_audit(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each logged rule is still in effect, is overridden or matches no agency."""
    return optin.summarize_rule_effects(
        read_table(spark, folder, "optin_rules"), _master(spark, folder, run_date)
    )
