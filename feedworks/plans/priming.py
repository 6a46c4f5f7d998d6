"""One-off loads that seed the warehouse before the daily jobs start: history, static tables and lookups."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import INFO, as_findings, bad_line_findings
from feedworks.frames import union_all
from feedworks.operators import history, optin, rule_files
from feedworks.plans.dimension_load import HistoryStore
from feedworks.plans.optin import OptinStore
from feedworks.plans.reseller_extract import ExtractRecords
from feedworks.scratch import Scratch
from feedworks.session import run_concurrently
from feedworks.sinks.tables import TableChange, AppendOnlyTable, Table, write_together
from feedworks.sources.archives import member_path
from feedworks.sources.csv_files import read_strict_csv
from feedworks.sources.delimited import BAD_LINE_SCHEMA, infer_types, parse_plain
from feedworks.sources.lookups import LOOKUP_COLUMNS, read_landing_file, lookup_path

RUN_NAME = "priming"
STATIC_VIEW = "optin_static"

AUDIT_HISTORY_PATH = "history/extract_audit.csv"
_AUDIT_HISTORY_COLUMNS = {
    "reseller_name": "string",
    "job_run_ts": "timestamp",
    "file_name": "string",
    "row_count": "bigint",
}

DECLARED_SCHEMA_LOOKUPS = (
    "carrier_config",
    "fare_categories",
    "group_prefixes",
    "subgroup_prefixes",
)
INFERRED_SCHEMA_LOOKUPS = ("carrier_markets", "fare_features", "country_regions")


def _row_count_finding(df: DataFrame, check_name: str, table: Table) -> DataFrame:
    count_df = df.agg(F.count("*").alias("rows"))
    return as_findings(
        count_df,
        check_name,
        INFO,
        subject=F.lit(table.name),
        detail="rows",
        occurrences=F.col("rows"),
    )


def _rows_loaded_findings(tables: Iterable[Table]) -> DataFrame:
    return union_all(
        _row_count_finding(table.read(), "rows_loaded", table) for table in tables
    )


def prime_dimensions(
    members: DataFrame, store: HistoryStore, run_date: date, *, tidy: bool = False
) -> None:
    """Overwrite the eight history tables from legacy history files, and quarantine malformed lines.

    With ``tidy``, open creatives are adjusted to start no earlier than their campaign, and rows are deduplicated.
    """
    store.forget_stopped_replay()
    history_rows, bad_lines = history.parse_history_files(members)
    if tidy:
        history_rows = history.align_open_creatives(history_rows).distinct()
    with Scratch(store.spark) as scratch:
        run_concurrently(
            store.spark,
            lambda: write_together(
                *store.replaced_by(scratch.keep(history_rows, partition_by="dimension"))
            ),
            lambda: store.quarantine.append(bad_lines, RUN_NAME),
        )
    quarantine_findings = bad_line_findings(
        store.quarantine.read_run(RUN_NAME), member_path()
    )
    store.findings.record(
        _rows_loaded_findings(store.tables.values()).unionByName(quarantine_findings),
        run_date,
        RUN_NAME,
    )


def load_static_tables(members: DataFrame, store: OptinStore, run_date: date) -> None:
    """Overwrite the four tables of allowed values per customer, and register the ``optin_static`` view over them."""
    static_rows, bad_lines = rule_files.parse_static_files(members)

    def load_table(name: str) -> None:
        table_rows = static_rows.filter(F.col("table_name") == name)
        store.static_tables[name].replace(
            table_rows.withColumnRenamed("entry", rule_files.STATIC_TABLES[name])
        )

    load_tasks = [partial(load_table, name) for name in store.static_tables]
    run_concurrently(
        store.spark, *load_tasks, lambda: store.quarantine.replace(bad_lines)
    )
    store.static_rows().createOrReplaceTempView(STATIC_VIEW)
    quarantine_findings = bad_line_findings(store.quarantine.read(), member_path())
    store.load_findings.record(
        _rows_loaded_findings(store.static_tables.values()).unionByName(
            quarantine_findings
        ),
        run_date,
        RUN_NAME,
    )


def prime_optin_state(input_dir: str, store: OptinStore) -> None:
    """Overwrite the four opt-in state tables from the CSV files in ``<input_dir>/<table name>``.

    The tables must stay consistent with each other, so all files are read before any table is overwritten.
    A malformed row fails the load and leaves all four unchanged.
    """
    with Scratch(store.spark) as scratch:

        def read_state_csv(table: Table) -> DataFrame:
            return scratch.keep(
                read_strict_csv(store.spark, f"{input_dir}/{table.name}", table.schema)
            )

        tables = store.state_tables
        rows_by_table = dict(
            zip(
                tables,
                run_concurrently(
                    store.spark, *(partial(read_state_csv, table) for table in tables)
                ),
                strict=True,
            )
        )
        agency_keys = union_all(
            rows_by_table[table].select(*optin.AGENCY_KEY)
            for table in (store.applied_details, store.vendor_list)
        )
        store.start_over(
            optin.build_placeholder_locations(agency_keys),
            *(TableChange(table, rows_by_table[table]) for table in tables),
        )


def append_audit_history(
    landing: DataFrame, warehouse: str, run_date: date, run: str = RUN_NAME
) -> Table:
    """Append the legacy history of sent extracts to the extract audit. Idempotent per ``run`` name."""
    records = ExtractRecords(landing.sparkSession, warehouse)
    audit = records.audit
    if audit.has_run(run):
        return audit
    quarantine = AppendOnlyTable(
        records.spark, f"{warehouse}/resellers/audit_quarantine", BAD_LINE_SCHEMA
    )
    audit_rows, bad_lines = parse_plain(
        read_landing_file(landing, AUDIT_HISTORY_PATH), _AUDIT_HISTORY_COLUMNS
    )
    quarantine.append(bad_lines, run)
    audit_rows = audit.read([]).unionByName(
        audit_rows.select(*_AUDIT_HISTORY_COLUMNS), allowMissingColumns=True
    )
    findings = [
        _row_count_finding(audit_rows, "rows_loaded", audit),
        _row_count_finding(audit.read().union(audit_rows), "rows_in_table", audit),
        bad_line_findings(quarantine.read_run(run), F.lit(AUDIT_HISTORY_PATH)),
    ]
    records.findings.record(union_all(findings), run_date, run)
    audit.appended(audit_rows, run).write()
    return audit


def lookup_table(spark: SparkSession, warehouse: str, name: str) -> Table:
    """Return the warehouse table for a shopping lookup. Its schema is determined by the latest load."""
    return Table(spark, f"{warehouse}/shopping/lookups/{name}")


def onboard_shopping(landing: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Overwrite the seven shopping lookups from their files, and register a ``shopping_<lookup>`` view for each.

    Four have declared schemas and three use schema inference. A lookup whose file is missing becomes
    empty. Returns only the lookups whose files were present.
    """
    spark = landing.sparkSession
    names = (*DECLARED_SCHEMA_LOOKUPS, *INFERRED_SCHEMA_LOOKUPS)
    quarantine = Table(
        spark,
        f"{warehouse}/shopping/lookup_quarantine",
        f"path string, {BAD_LINE_SCHEMA}",
    )

    def load_lookup(files: DataFrame, name: str) -> DataFrame:
        file = files.filter(F.col("path") == lookup_path(name))
        columns = LOOKUP_COLUMNS[name]
        lookup_rows, bad_lines = parse_plain(
            file,
            (
                infer_types(file, list(columns))
                if name in INFERRED_SCHEMA_LOOKUPS
                else columns
            ),
        )
        table = lookup_table(spark, warehouse, name)
        table.replace(lookup_rows.drop("path"))
        table.read().createOrReplaceTempView(f"shopping_{name}")
        return bad_lines

    with Scratch(spark) as scratch:
        files = scratch.keep(
            landing.filter(F.col("path").isin(*map(lookup_path, names))).select(
                "path", "content"
            )
        )
        quarantine.replace(
            union_all(
                run_concurrently(
                    spark, *(partial(load_lookup, files, name) for name in names)
                )
            )
        )
        existing_paths = {row.path for row in files.select("path").collect()}
    return {
        name: lookup_table(spark, warehouse, name).read()
        for name in names
        if lookup_path(name) in existing_paths
    }
