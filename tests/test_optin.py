from __future__ import annotations

from datetime import date, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedworks.operators import optin
from feedworks.operators.rule_files import RULE_COLUMNS
from feedworks.plans import optin as jobs
from feedworks.queries.definitions import sql_definition
from feedworks.queries.optin import delivery_ledger, optin_load
from tests.support import (
    RULE_HEADER,
    assert_matches_sql,
    row_multiset,
    data_files,
    make_df,
    march,
    pack_zip,
    connect_duckdb,
    stopped_before,
    text,
    unpack_in_python,
    write_tables,
)

YESTERDAY = date(2024, 3, 13)
TODAY = date(2024, 3, 14)


def master(spark, agencies_by_date):
    """Build agency master snapshots for customer 1 in region NOR from 'code/country' strings."""
    rows = [
        (code[:4], day, 1, "alpha", "name", code[5:] or None, "NOR", None)
        for day, codes in agencies_by_date.items()
        for code in codes
    ]
    return make_df(spark, "agency_master", rows)


def rule_log(spark, *lines):
    rows = [
        (file_id, 1, 1, *line.split(","), "f.csv", march(1))
        for file_id, line in enumerate(lines, start=1)
    ]
    return make_df(spark, "optin_rules", rows)


@pytest.fixture
def store(spark, warehouse):
    return jobs.OptinStore(spark, warehouse)


def test_latest_rule_takes_precedence_regardless_of_scope(spark):
    agencies_df = master(spark, {TODAY: ["AAAA/XA", "BBBB/XA", "BBBB/XB", "CCCC"]})
    rules_df = rule_log(
        spark,
        "NOR,XA,AAAA,AIR,X1,D",
        " nor,**,**,air,x1\t,a",
        "NOR,XB,**,AIR,X1,D",
        "SOU,**,**,AIR,X2,A",
        "NOR,**,**,AIR,X1,?",
    )
    assert row_multiset(
        optin.build_vendor_list(rules_df, agencies_df),
        "agency_cd",
        "vendor_cd",
        "file_id",
    ) == row_multiset([("AAAA", "X1", 2), ("CCCC", "X1", 2)])
    assert row_multiset(
        optin.summarize_rule_effects(rules_df, agencies_df),
        "file_id",
        "agencies_matched",
        "agencies_decided",
        "status",
    ) == row_multiset(
        [
            (1, 1, 0, "overridden"),
            (2, 3, 2, "effective"),
            (3, 1, 1, "effective"),
            (4, 0, 0, "unmatched"),
            (5, 0, 0, "unmatched"),
        ]
    )


def test_over_limit_agency_blocks_only_its_customer(spark):
    rows = [
        (1, "A", "AIR", "Y"),
        (1, "A", "AIR", "X"),
        (2, "B", "AIR", "X"),
        (2, "B", "CAR", "X"),
        (2, "B", "HTL", "X"),
        (2, "C", "AIR", "X"),
    ]
    vendor_list_df = make_df(spark, optin.LIST_SCHEMA, [(*row, 1, 1) for row in rows])
    assert row_multiset(
        optin.find_over_limit_agencies(vendor_list_df, limit=2)
    ) == row_multiset([(2, "B", 3, 1, 1)])
    assert row_multiset(optin.vendor_extract(vendor_list_df, limit=2)) == row_multiset(
        [(1, "A", "AIR", "X,Y", 2)]
    )


def test_loads_valid_files_exactly_once_across_restarts(spark, store):
    def make_delivery(day, members):
        name = f"ads_alpha_optin_list_202403{day:02d}_csv.zip"
        return [
            (name, march(day), pack_zip(members)),
            (f"{name}.done", march(day), b""),
        ]

    def run_load(files, **options):
        allowed_values = [
            ("customer_owner", "alpha", "AAAA"),
            ("customer_region", "alpha", "NOR"),
            ("vendor_type", "alpha", "AIR"),
        ]
        reference_df = make_df(
            spark,
            "table_name string, customer_name string, entry string",
            allowed_values,
        )
        agencies_df = master(spark, {TODAY: ["AAAA/XA", "BBBB/XB"]})
        jobs.load_rule_files(
            make_df(spark, "bundle_files", files),
            reference_df,
            agencies_df,
            store,
            TODAY,
            **options,
        )

    first_delivery = make_delivery(
        1,
        {
            "AAAA_20240301_02.csv": text(RULE_HEADER, "nor,**,**,AIR,X1,A"),
            "AAAA_20240301_03.csv": text(
                RULE_HEADER, "NOR,**,**,AIR,X2,A", "NOR,XA,BBBB,AIR,X2,A"
            ),
            "AAAA_20240301_01.csv": text(RULE_HEADER, "NOR,XB,**,AIR,X1,D"),
            "notes.txt": "",
        },
    )
    second_delivery = make_delivery(
        2, {"AAAA_20240302.csv": text(RULE_HEADER, "NOR,**,BBBB,AIR,X3,A")}
    )
    store.adopt_log(rule_log(spark, "NOR,XA,AAAA,AIR,X0,A"))
    for table in ("optin_details", "agency_vendor_last", "delivery_ledger", "runs"):
        with stopped_before(table):
            run_load(first_delivery, write_extract=False)
    run_load(first_delivery + second_delivery[:1], write_extract=False)
    assert (store.headers.read().count(), store.extract.read().count()) == (3, 0)
    run_load(first_delivery + second_delivery)

    assert row_multiset(store.rule_log.read(), "file_id", "file_name") == row_multiset(
        store.headers.read(), "file_id", "file_name"
    )
    assert row_multiset(
        store.vendor_list.read(), "agency_cd", "vendor_cd", "file_id"
    ) == row_multiset([("AAAA", "X0", 1), ("AAAA", "X1", 2), ("BBBB", "X3", 4)])
    assert row_multiset(store.applied_details.read(), "file_id") == row_multiset(
        [(1,), (2,), (2,), (3,), (4,)]
    )
    assert row_multiset(
        store.extract.read(), "agency_cd", "vendor_list"
    ) == row_multiset([("AAAA", "X0,X1"), ("BBBB", "X3")])
    assert row_multiset(
        store.file_errors.read(), "member", "line_id", "error_cd"
    ) == row_multiset(
        [("AAAA_20240301_03.csv", 2, "agency"), ("notes.txt", None, "bad_type")]
    )


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, store):
    after_retention = TODAY + timedelta(91)
    updated_agencies = ["AAAA/XB", "CCCC/XA", "DDDD/XA"]
    agencies_df = master(
        spark,
        {
            YESTERDAY: ["AAAA/XA", "BBBB/XA", "DDDD/XA"],
            TODAY: updated_agencies,
            after_retention: updated_agencies,
        },
    )
    rules_df = rule_log(spark, "NOR,**,**,AIR,X1,A", "NOR,XB,**,AIR,X1,D")
    jobs.rebuild_state(rules_df, optin.get_master_as_of(agencies_df, YESTERDAY), store)
    for table in ("refresh_history", "vendor_extract", "optin_apply_details", "runs"):
        with stopped_before(table):
            jobs.refresh(rules_df, agencies_df, store, TODAY)

    assert jobs.refresh(rules_df, agencies_df, store, TODAY)
    assert row_multiset(store.applied_details.read()) == row_multiset(
        optin.expand_rules(rules_df, optin.get_master_as_of(agencies_df, TODAY))
    )
    assert (
        row_multiset(store.vendor_list.read(), "agency_cd")
        == row_multiset(store.extract.read(), "agency_cd")
        == row_multiset([("CCCC",), ("DDDD",)])
    )
    assert row_multiset(
        store.refresh_history.read(), "agency_cd", "file_id", "change"
    ) == row_multiset([("AAAA", 2, "add"), ("BBBB", 1, "delete"), ("CCCC", 1, "add")])

    files_before = [
        data_files(table.path) for table in (*store.state_tables, store.extract)
    ]
    assert not jobs.refresh(rules_df, agencies_df, store, TODAY)
    assert store.refresh_history.read().count() == 3
    assert not jobs.refresh(rules_df, agencies_df, store, after_retention)
    assert store.refresh_history.read().isEmpty()
    assert [
        data_files(table.path) for table in (*store.state_tables, store.extract)
    ] == files_before


def test_limit_check_rescans_only_buckets_with_previous_violations(spark, store):
    days = (YESTERDAY, TODAY)
    unchanged_df = make_df(
        spark,
        "agency_master",
        [("ZZZZ", day, 2, "beta", "name", "XA", "NOR", None) for day in days],
    )
    agencies_df = master(
        spark, {YESTERDAY: ["AAAA/XA"], TODAY: ["AAAA/XA", "BBBB/XA"]}
    ).union(unchanged_df)
    single_customer_rules_df = rule_log(
        spark, *(f"NOR,**,**,AIR,X{i},A" for i in range(3))
    )
    rules_df = single_customer_rules_df.withColumn(
        "customer_id", F.expr("least(file_id, 2)")
    )
    for day in days:
        assert jobs.refresh(
            rules_df, agencies_df, store, day, jobs.OptinSettings(vendor_limit=1)
        )

    findings = row_multiset(store.refresh_findings.read(), "run_dt", "subject")
    assert findings == row_multiset((day, "customer 2, agency ZZZZ") for day in days)
    assert row_multiset(
        spark.read.parquet(*jobs.find_offenders(store, 1).inputFiles()), "customer_id"
    ) == row_multiset([(2,), (2,)])
    assert jobs.find_offenders(store, 0).count() == 3
    jobs.rebuild_state(
        single_customer_rules_df, optin.get_master_as_of(agencies_df, TODAY), store
    )
    assert row_multiset(jobs.find_offenders(store, 1), "agency_cd") == row_multiset(
        [("AAAA",), ("BBBB",)]
    )


def test_vendor_list_from_sample_deliveries_matches_reference_sql(
    spark, data_dir, tmp_path
):
    sample_dir = data_dir / "sf0.01"

    def read_table(name):
        return pq.read_table(sample_dir / f"{name}.parquet").to_pylist()

    file_names = {file["file_name"] for file in read_table("bundle_files")}
    completed_bundles = {
        name
        for name in file_names
        if name.endswith(".zip") and f"{name}.done" in file_names
    }
    members = [
        member
        for member in unpack_in_python(sample_dir, ".zip")
        if member[0] in completed_bundles
    ]
    agencies = [
        row for row in read_table("agency_master") if row["snapshot_dt"] == TODAY
    ]
    known_customers = [
        (row["customer_name"], row["customer_id"])
        for row in agencies
        if row["customer_id"] is not None
    ]
    customer_id_by_bundle = {
        name: min(
            (
                customer_id
                for customer, customer_id in known_customers
                if customer == name.split("_")[1]
            ),
            default=0,
        )
        for name in completed_bundles
    }
    assert row_multiset(delivery_ledger(spark, str(sample_dir))) == row_multiset(
        [
            (name, None, "Y", "N", customer_id_by_bundle[name])
            for name in completed_bundles
        ]
        + [
            (name, member, "N", "N/A", customer_id_by_bundle[name])
            for name, member, *_ in members
        ]
    )

    staged_files = [
        row for row in read_table("staged_files") if row["kind"] == "static"
    ]
    staged_files += [(*member[:3], "rules", member[3]) for member in members]
    pre_load_conn = connect_duckdb(
        write_tables(
            tmp_path / "a",
            staged_files=staged_files,
            agency_master=agencies,
            optin_rules=read_table("optin_rules"),
        )
    )
    accepted_lines = pre_load_conn.execute(
        f"""SELECT bundle, file_id, line_id, {", ".join(RULE_COLUMNS)}, file_name
            FROM ({sql_definition("stage_rule_lines")})
            JOIN ({sql_definition("rule_file_verdicts")}) USING (bundle, member)
            WHERE verdict = 'accepted'"""
    ).fetchall()
    new_rules = [
        (file_id, line_id, customer_id_by_bundle[bundle], *rest, march(14))
        for bundle, file_id, line_id, *rest in accepted_lines
    ]
    post_load_conn = connect_duckdb(
        write_tables(
            tmp_path / "b",
            agency_master=agencies,
            optin_rules=read_table("optin_rules") + new_rules,
        )
    )
    blocked_sql = f"customer_id IN (SELECT customer_id FROM ({sql_definition('vendor_threshold')})) AS extract_blocked"
    assert new_rules
    assert_matches_sql(
        optin_load(spark, str(sample_dir)),
        post_load_conn,
        f"SELECT *, {blocked_sql} FROM ({sql_definition('last_action_wins')})",
    )


def test_single_day_master_changes_are_recorded_once_without_repartitioning_by_day(
    spark, warehouse
):
    store = jobs.OptinStore(spark, warehouse)
    expected = [(YESTERDAY, "A"), (TODAY, "B"), (TODAY, "C")]
    with mock.patch.object(type(spark.range(1)), "hint", side_effect=AssertionError):
        for day, agency in [*expected, expected[1]]:
            changes_df = make_df(
                spark,
                jobs.HISTORY_SCHEMA,
                [{"refresh_dt": day, "agency_cd": agency}] * 2,
            )
            jobs.record_master_changes(changes_df, [day], store)
    assert row_multiset(
        store.refresh_history.read(), "refresh_dt", "agency_cd"
    ) == row_multiset(expected)
