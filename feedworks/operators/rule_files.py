"""Validation of the rule files that customers use to opt their agencies in and out of vendors.

Files from all deliveries are validated in a single query plan. Each file is accepted or rejected as a whole, and
every error is reported so that the customer can fix them all at once.

Deliveries from multiple days can be validated in one batch. In that case each row has a ``snapshot_dt`` and is
validated against that day's agency master snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.functions.text import (
    base_name,
    normalize_code,
    matches_fully,
    translate_value,
    trim_space,
    to_yn_flag,
)
from feedworks.operators.joins import splittable
from feedworks.operators.optin import WILDCARD
from feedworks.operators.ordering import scalar_max, with_row_numbers
from feedworks.scratch import Scratch
from feedworks.sources.delimited import (
    ParseResult,
    parse_plain,
    split_quoted_records,
    unquote,
)

FILE_KEY = ("bundle", "member")
MARKER_SUFFIX = ".done"


@dataclass(frozen=True)
class RuleField:
    """Rule file field spec: column name, header name, and the length, pattern and description of valid values."""

    column: str
    heading: str
    length: int
    pattern: str
    description: str


RULE_FIELDS = (
    RuleField("region_cd", "REGION_CODE", 3, "[A-Za-z]+", "three letters"),
    RuleField("country_cd", "COUNTRY_CODE", 2, r"[A-Za-z]+|\*\*", "two letters, or **"),
    RuleField(
        "agency_cd", "AGENCY_CODE", 4, "[A-Za-z0-9]+", "four letters or digits, or **"
    ),
    RuleField("vendor_type_cd", "VENDOR_TYPE", 3, "[A-Za-z]+", "three letters"),
    RuleField("vendor_cd", "VENDOR_CODE", 2, "[A-Za-z0-9]+", "two letters or digits"),
    RuleField("action_cd", "ACTION_CODE", 1, "[ADad]", "A or D"),
)
RULE_COLUMNS = tuple(field.column for field in RULE_FIELDS)

# Reference tables of allowed values per customer, each mapped to the column it has besides ``customer_name``.
STATIC_TABLES = {
    "customer": "display_name",
    "customer_owner": "owner_cd",
    "customer_region": "region_cd",
    "vendor_type": "vendor_type_cd",
}

# Customer-facing messages for errors that are not tied to a single field.
_ERROR_MESSAGES = {
    "bad_type": "The file must be a .csv file.",
    "bad_name": "Name the file <owner code>_<yyyyMMdd>.csv, optionally with _GDS or _<two digits> before the ending.",
    "empty": "The file is empty.",
    "no_data": "The file has no line below its header.",
    "field_count": "The line must have six fields.",
    "delimiter": "Fields must be separated by commas.",
    "owner": "The owner code in the file name is not one of yours.",
    "region": "The region is not one of yours.",
    "vendor_type": "The vendor type is not one of yours.",
    "country": "You have no agency in this region and country.",
    "agency": "You have no such agency in this region and country.",
}

# Owner code, date and optional suffix. The date is only checked digit by digit, so month 19 passes.
_FILE_STEM_PATTERN = "[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](?:_GDS|_[0-9]{2})?"
_CSV_SUFFIX_PATTERN = r"\.[Cc][Ss][Vv]"


def customer_name() -> Column:
    """Extract the customer from a ``bundle`` name of the form ``<product>_<customer>_optin_list_<date>_csv.zip``."""
    return F.get(F.split("bundle", "_"), 1)


def find_completed_deliveries(files: DataFrame) -> DataFrame:
    """Return the zip files in ``files`` that have an upload completion marker."""
    file_name = F.col("file_name")
    markers = files.filter(file_name.endswith(".zip" + MARKER_SUFFIX))
    completed_uploads = markers.select(
        F.left(file_name, F.length(file_name) - len(MARKER_SUFFIX)).alias("file_name")
    )
    return files.filter(file_name.endswith(".zip")).join(
        completed_uploads, "file_name", "left_semi"
    )


def _snapshot_date_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "snapshot_dt"]


def with_load_day(
    deliveries: DataFrame, files: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Add ``snapshot_dt``, the first of ``days`` on or after both a zip and its marker arrived. Drop later zips."""
    file_name = F.col("file_name")
    markers = files.filter(file_name.endswith(MARKER_SUFFIX)).select(
        F.left(file_name, F.length(file_name) - len(MARKER_SUFFIX)).alias("file_name"),
        F.col("arrived_ts").alias("marked_ts"),
    )
    # Empty files read from a directory have no arrival timestamp.
    completion_dt = F.greatest(
        F.col("arrived_ts").cast("date"),
        F.col("marked_ts").cast("date"),
        F.lit(days[0]),
    )
    load_day = F.array_min(
        F.filter(F.lit(list(days)), lambda day: day >= completion_dt)
    )
    dated_deliveries = deliveries.join(markers, "file_name").select(
        *deliveries.columns, load_day.alias("snapshot_dt")
    )
    return dated_deliveries.filter("snapshot_dt IS NOT NULL")


def with_customer_id(df: DataFrame, agency_master: DataFrame) -> DataFrame:
    """Add ``customer_id``: the lowest ID in ``agency_master`` for the ``bundle``'s customer, or 0 if unmatched."""
    join_keys = ["customer_name", *_snapshot_date_columns(df)]
    customers = agency_master.groupBy(*join_keys).agg(
        F.min("customer_id").alias("customer_id")
    )
    with_customer_name = df.withColumn("customer_name", customer_name())
    return (
        with_customer_name.join(customers, join_keys, "left")
        .select(*df.columns, "customer_id")
        .fillna(0, "customer_id")
    )


def delivery_ledger(
    deliveries: DataFrame,
    members: DataFrame,
    agency_master: DataFrame,
    *,
    processed: bool = False,
) -> DataFrame:
    """Build one ledger row per delivery and one per member file. Only delivery rows have a processed status."""
    bundles = deliveries.select(
        F.col("file_name").alias("bundle"), *_snapshot_date_columns(deliveries)
    )
    is_bundle = F.isnull("member")
    files = (
        members.filter(F.col("line_offset") == 0)
        .select(*FILE_KEY)
        .join(bundles, "bundle")
    )
    entries = files.unionByName(bundles, allowMissingColumns=True)
    flags = {
        "outer_file_flag": to_yn_flag(is_bundle),
        "processed_flag": F.when(is_bundle, to_yn_flag(F.lit(processed))).otherwise(
            "N/A"
        ),
    }
    return with_customer_id(entries.withColumns(flags), agency_master)


def parse_static_files(members: DataFrame) -> ParseResult:
    """Parse the ``<static table>.txt`` files into rows of ``table_name``, ``customer_name`` and ``entry``."""
    table_name = translate_value(
        F.col("member"), {f"{name}.txt": name for name in STATIC_TABLES}
    )
    files = members.withColumn("table_name", table_name).filter(
        F.col("table_name").isNotNull()
    )
    rows, bad_lines = parse_plain(files, {"customer_name": "string", "entry": "string"})
    return ParseResult(rows.select("table_name", "customer_name", "entry"), bad_lines)


def validate_file_names(members: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``name_status``, plus ``owner_cd`` and ``file_type`` for valid names."""
    file_name = F.col("file_name")
    is_valid = matches_fully(file_name, _FILE_STEM_PATTERN + _CSV_SUFFIX_PATTERN)
    status = (
        F.when(is_valid, "valid")
        .when(file_name.rlike(_CSV_SUFFIX_PATTERN + r"\z"), "bad_name")
        .otherwise("bad_type")
    )
    suffix = F.split_part(F.substring_index(file_name, ".", 1), F.lit("_"), F.lit(3))
    file_type = F.when(suffix == "", "A").when(suffix == "GDS", "G").otherwise("Q")
    return members.withColumn("file_name", base_name(F.col("member"))).withColumns(
        {
            "name_status": status,
            "owner_cd": F.when(is_valid, file_name.substr(1, 4)),
            "file_type": F.when(is_valid, file_type),
        }
    )


def read_records(members: DataFrame) -> DataFrame:
    """Parse files with valid names into records, and list each record's format ``errors``.

    The header has ``line_id`` 0. The six rule columns are unquoted but otherwise unchanged, and null
    where the record has too few fields. Each error is a struct of ``field_no`` and ``error_cd``.
    """
    files = (
        validate_file_names(members)
        .filter(F.col("name_status") == "valid")
        .select(*FILE_KEY, "line_offset", "content")
    )
    field_exprs = {
        column: unquote(F.get("fields", index))
        for index, column in enumerate(RULE_COLUMNS)
    }
    records = split_quoted_records(files).select(
        *FILE_KEY,
        F.col("record_no").cast("bigint").alias("line_id"),
        F.size("fields").alias("field_count"),
        evaluate_once(**field_exprs),
    )
    trimmed = records.select(
        "*",
        evaluate_once(
            trimmed=F.array(*(trim_space(F.col(column)) for column in RULE_COLUMNS))
        ),
    )
    checks = F.when(F.col("line_id") == 0, _header_checks()).otherwise(_row_checks())
    return trimmed.select(
        *FILE_KEY, "line_id", *RULE_COLUMNS, evaluate_once(checks=checks)
    ).select(
        *FILE_KEY, "line_id", *RULE_COLUMNS, F.array_compact("checks").alias("errors")
    )


def _error_struct(field_no: int, error_cd: str) -> Column:
    return F.struct(
        F.lit(field_no).alias("field_no"), F.lit(error_cd).alias("error_cd")
    )


def _field_count_checks(first_field_length: int) -> list[Column]:
    """A first field that is too long, in a record with a wrong field count, points to a wrong delimiter."""
    has_wrong_field_count = F.col("field_count") != len(RULE_FIELDS)
    return [
        F.when(has_wrong_field_count, _error_struct(0, "field_count")),
        F.when(
            has_wrong_field_count
            & (F.length(F.get("trimmed", 0)) > first_field_length),
            _error_struct(0, "delimiter"),
        ),
    ]


def _header_checks() -> Column:
    header_name_checks = (
        F.when(
            F.lower(F.get("trimmed", index)) != field.heading.lower(),
            _error_struct(index + 1, "header_name"),
        )
        for index, field in enumerate(RULE_FIELDS)
    )
    return F.array(
        *_field_count_checks(len(RULE_FIELDS[0].heading)), *header_name_checks
    )


def _row_checks() -> Column:
    checks = _field_count_checks(RULE_FIELDS[0].length)
    for index, field in enumerate(RULE_FIELDS):
        value = F.get("trimmed", index)
        field_no = index + 1
        blank_check = F.when(value == "", _error_struct(field_no, "blank"))
        format_check = F.when(
            F.length(value) != field.length, _error_struct(field_no, "length")
        ).when(~matches_fully(value, field.pattern), _error_struct(field_no, "pattern"))
        if field.column == "agency_cd":
            # Exempt the wildcard, which is shorter than an agency code. A blank agency also gets a length error.
            checks += [blank_check, F.when(value != WILDCARD, format_check)]
        else:
            checks.append(F.coalesce(blank_check, format_check))
    return F.array(*checks)


def format_errors(records: DataFrame) -> DataFrame:
    """Return one row per format error, with ``line_id``, ``field_no`` (0 for record-level errors) and ``error_cd``."""
    return records.select(*FILE_KEY, "line_id", F.inline("errors"))


def _aggregate_file_totals(records: DataFrame) -> DataFrame:
    return records.groupBy(*FILE_KEY).agg(
        F.max("line_id").alias("data_rows"),
        F.sum(F.size("errors")).alias("format_errors"),
    )


def get_well_formed_lines(records: DataFrame) -> DataFrame:
    """Return data records from files with no format errors, adding the line text and file name."""
    invalid_files = format_errors(records).select(*FILE_KEY).distinct()
    lines = records.filter(F.col("line_id") > 0).join(
        invalid_files, list(FILE_KEY), "left_anti"
    )
    return lines.select(
        *FILE_KEY,
        "line_id",
        *RULE_COLUMNS,
        F.concat_ws(",", *RULE_COLUMNS).alias("line_txt"),
        base_name(F.col("member")).alias("file_name"),
    )


def _reference_key(check_name: str | Column, *codes: Column) -> Column:
    """Build the composite join key for a reference check from its name, the customer and ``codes``."""
    return F.array(F.lit(check_name), F.col("customer_name"), *codes)


def reference_errors(
    lines: DataFrame, static_rows: DataFrame, agency_master: DataFrame
) -> DataFrame:
    """Validate staged lines against their customer's reference data, returning one row per failed check.

    Each check is encoded as a reference key so that a single anti-join runs them all. The owner code is
    file-level, so it is checked once per file and reported with ``line_id`` 0.
    """
    region, country, agency, vendor_type = map(F.col, RULE_COLUMNS[:4])
    snapshot_columns = [
        F.col(name).cast("string") for name in _snapshot_date_columns(lines)
    ]
    normalized = lines.select(
        *FILE_KEY,
        *_snapshot_date_columns(lines),
        "line_id",
        "file_name",
        evaluate_once(
            customer_name=customer_name(),
            **{column: normalize_code(F.col(column)) for column in RULE_COLUMNS[:4]},
        ),
    )
    line_keys = F.array(
        F.when(
            F.col("line_id") == 1,
            _reference_key("owner", F.upper(F.col("file_name").substr(1, 4))),
        ),
        _reference_key("region", region),
        _reference_key("vendor_type", vendor_type),
        F.when(
            country != WILDCARD,
            _reference_key("country", *snapshot_columns, region, country),
        ),
        F.when(
            agency != WILDCARD,
            _reference_key("agency", *snapshot_columns, region, country, agency),
        ),
    )
    references = normalized.select(
        *FILE_KEY, "line_id", F.explode(line_keys).alias("claim")
    ).dropna(subset="claim")

    check_by_table = {
        "customer_owner": "owner",
        "customer_region": "region",
        "vendor_type": "vendor_type",
    }
    static_key_expr = _reference_key(
        translate_value(F.col("table_name"), check_by_table), F.col("entry")
    )
    master_keys = F.array(
        _reference_key("country", *snapshot_columns, region, country),
        _reference_key("agency", *snapshot_columns, region, country, agency),
        _reference_key("agency", *snapshot_columns, region, F.lit(WILDCARD), agency),
    )
    static_references = static_rows.dropna(subset="customer_name").select(
        static_key_expr.alias("claim")
    )
    valid_references = static_references.union(
        agency_master.dropna(subset="customer_name").select(F.explode(master_keys))
    ).distinct()

    error_cd = F.get("claim", 0)
    line_id = F.when(error_cd == "owner", 0).otherwise(F.col("line_id"))
    failed_references = references.join(
        splittable(valid_references), "claim", "left_anti"
    )
    return failed_references.select(
        *FILE_KEY, line_id.alias("line_id"), error_cd.alias("error_cd")
    )


def build_validation_results(
    members: DataFrame, records: DataFrame, failed_references: DataFrame
) -> DataFrame:
    """Return each member file's validation status (``verdict``), ``error_count`` and number of ``data_rows``."""
    reference_error_counts = failed_references.groupBy(*FILE_KEY).agg(
        F.count("*").alias("reference_errors")
    )
    has_valid_name = F.col("name_status") == "valid"
    status = (
        F.when(~has_valid_name, F.col("name_status"))
        .when(F.isnull("data_rows"), "empty")
        .when(F.col("data_rows") == 0, "no_data")
        .when(F.col("format_errors") > 0, "bad_format")
        .when(F.col("reference_errors") > 0, "bad_reference")
        .otherwise("accepted")
    )
    return (
        validate_file_names(members.filter(F.col("line_offset") == 0))
        .join(_aggregate_file_totals(records), list(FILE_KEY), "left")
        .join(reference_error_counts, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            "member_no",
            "file_name",
            status.alias("verdict"),
            (F.zeroifnull("format_errors") + F.zeroifnull("reference_errors")).alias(
                "error_count"
            ),
            F.when(has_valid_name, F.zeroifnull("data_rows")).alias("data_rows"),
        )
    )


def build_error_report(
    records: DataFrame, failed_references: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return every error in the rejected files, with a ``message`` and the line and field where applicable."""
    file_level_errors = validation_results.filter(
        F.col("verdict").isin("bad_type", "bad_name", "empty", "no_data")
    )
    errors = (
        format_errors(records)
        .unionByName(failed_references, allowMissingColumns=True)
        .unionByName(
            file_level_errors.select(*FILE_KEY, F.col("verdict").alias("error_cd")),
            allowMissingColumns=True,
        )
    )
    field_messages = F.when(
        F.col("error_cd") == "header_name",
        F.lit([f"The heading must be {field.heading}." for field in RULE_FIELDS]),
    ).otherwise(
        F.lit(
            [f"{field.heading} must be {field.description}." for field in RULE_FIELDS]
        )
    )
    message = F.coalesce(
        translate_value(F.col("error_cd"), _ERROR_MESSAGES),
        F.get(field_messages, F.col("field_no") - 1),
    )
    return errors.withColumn("message", message)


def assign_file_ids(
    validation_results: DataFrame, rule_log: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign sequential IDs to accepted files in delivery order, after the maximum ``file_id`` in ``rule_log``."""
    flagged = validation_results.withColumn(
        "is_rejected", F.col("verdict") != "accepted"
    )
    sort_columns = [
        "is_rejected",
        *_snapshot_date_columns(validation_results),
        "bundle",
        "member_no",
        "member",
    ]
    numbered = with_row_numbers(flagged, sort_columns, "file_no", scratch)
    file_id = F.when(
        ~F.col("is_rejected"),
        F.coalesce(scalar_max(rule_log, "file_id"), F.lit(0)) + F.col("file_no"),
    )
    return numbered.select(*validation_results.columns, file_id.alias("file_id"))
