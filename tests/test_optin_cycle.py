from __future__ import annotations

from datetime import date

import pytest

from feedworks.operators import optin
from feedworks.plans.optin import (
    OptinSettings,
    OptinStore,
    load_rule_files,
    find_new_deliveries,
    refresh,
)
from feedworks.plans.optin_cycle import run_cycle
from tests.support import (
    RULE_HEADER,
    row_multiset,
    data_files,
    make_df,
    march,
    pack_zip,
    stopped_before,
    stopped_inside,
    text,
)

D1, D2, D3, D5 = (date(2024, 3, day) for day in (1, 2, 3, 5))
# Customer alpha's agency BBBB is absent from one daily snapshot. Customer beta's agency ZZZZ is in every snapshot.
AGENCIES_BY_DATE = {
    D1: ["AAAA", "BBBB"],
    D2: ["AAAA"],
    D3: ["AAAA", "BBBB"],
    D5: ["AAAA", "BBBB"],
}


def delivery(customer, sequence_number, marker_ts, *lines):
    name = f"ads_{customer}_optin_list_{sequence_number}_csv.zip"
    members = {"OWNR_20240301.csv": text(RULE_HEADER, *lines)}
    return [(name, march(1), pack_zip(members)), (f"{name}.done", marker_ts, b"")]


@pytest.fixture
def lookups(spark):
    allowed_values = [
        ("customer_owner", "OWNR"),
        ("customer_region", "NOR"),
        ("vendor_type", "AIR"),
    ]
    reference_rows = [
        (table, name, entry)
        for table, entry in allowed_values
        for name in ("alpha", "beta")
    ]
    agencies = [
        (code, day, 1, "alpha")
        for day, codes in AGENCIES_BY_DATE.items()
        for code in codes
    ]
    agencies += [("ZZZZ", day, 2, "beta") for day in AGENCIES_BY_DATE]
    return (
        make_df(
            spark,
            "table_name string, customer_name string, entry string",
            reference_rows,
        ),
        make_df(
            spark,
            "agency_master",
            [(*agency, None, "XA", "NOR", None) for agency in agencies],
        ),
    )


@pytest.fixture
def store(spark, warehouse):
    seeded_store = OptinStore(spark, warehouse)
    rules = [
        (
            customer_id,
            1,
            customer_id,
            "NOR",
            "**",
            "**",
            "AIR",
            "X1",
            "A",
            "f.csv",
            march(1),
        )
        for customer_id in (1, 2)
    ]
    seeded_store.adopt_log(make_df(spark, "optin_rules", rules))
    return seeded_store


@pytest.mark.parametrize("pause_after", [None, D2])
def test_cycle_records_same_listings_in_single_or_resumed_run(
    spark, lookups, store, pause_after
):
    files = [
        *delivery("alpha", 9, march(2, 23, 59), "NOR,XA,AAAA,AIR,X2,A"),
        *delivery("alpha", 8, march(2), "NOR,XA,BBBB,AIR,X9,A"),
        *delivery("alpha", 1, march(4), "NOR,XA,AAAA,AIR,X1,D"),
        *delivery("alpha", 2, march(6), "NOR,**,**,AIR,X8,A"),
        *delivery("beta", 1, march(2), "NOR,**,**,AIR,X2,A"),
    ]
    inputs = (make_df(spark, "bundle_files", files), *lookups, store)
    settings = OptinSettings(1, history_days=3)
    if pause_after:
        assert run_cycle(*inputs, last=pause_after, settings=settings) == [D1, D2]
        with stopped_inside(store.periods):
            run_cycle(*inputs, settings=settings)
    assert run_cycle(*inputs, settings=settings) == (
        [D3, D5] if pause_after else list(AGENCIES_BY_DATE)
    )
    assert run_cycle(*inputs, settings=settings) == []

    assert row_multiset(
        store.periods.read(),
        "agency_cd",
        "vendor_cd",
        "from_dt",
        "to_dt",
        "file_id",
        "first_sent_dt",
    ) == row_multiset(
        [
            ("AAAA", "X1", D1, D5, 1, D1),
            ("AAAA", "X2", D2, None, 3, D5),
            ("BBBB", "X1", D1, D2, 1, D1),
            ("BBBB", "X1", D3, None, 1, D5),
            ("ZZZZ", "X1", D1, None, 2, D1),
            ("ZZZZ", "X2", D2, None, 4, None),
        ]
    )
    assert row_multiset(
        store.extract.read(), "agency_cd", "vendor_list"
    ) == row_multiset([("AAAA", "X2"), ("BBBB", "X1"), ("ZZZZ", "X1")])
    assert row_multiset(
        store.refresh_history.read(), "refresh_dt", "agency_cd", "change"
    ) == row_multiset([(D2, "BBBB", "delete"), (D3, "BBBB", "add")])
    assert row_multiset(store.file_errors.read(), "error_cd") == row_multiset(
        [("agency",)]
    )
    over_limit_days = {
        "customer 1, agency AAAA": [D2, D3],
        "customer 2, agency ZZZZ": [D2, D3, D5],
    }
    assert row_multiset(
        store.load_findings.read(), "run_dt", "subject"
    ) == row_multiset(
        [(day, subject) for subject, days in over_limit_days.items() for day in days]
        + [(D2, "ads_alpha_optin_list_8_csv.zip/OWNR_20240301.csv")]
    )
    rules_df = store.rule_log.read()
    master_df = optin.get_master_as_of(lookups[1], D5)
    assert row_multiset(store.applied_details.read()) == row_multiset(
        optin.expand_rules(rules_df, master_df)
    )
    assert row_multiset(store.vendor_list.read()) == row_multiset(
        optin.build_vendor_list(rules_df, master_df)
    )


def test_new_file_appends_only_its_details_without_rewriting_other_customers(
    spark, lookups, store
):
    load_rule_files(make_df(spark, "bundle_files", []), *lookups, store, D1)
    (other_partition,) = store.vendor_list.partitions_of(
        store.vendor_list.read().filter("customer_id = 2")
    )
    other_files_before = [
        data_files(table.folder(other_partition))
        for table in (store.vendor_list, store.extract)
    ]
    detail_files_before = data_files(store.applied_details.path)

    load_rule_files(
        make_df(
            spark, "bundle_files", delivery("alpha", 1, march(1), "NOR,**,**,AIR,X2,A")
        ),
        *lookups,
        store,
        D1,
    )
    added_files = map(str, data_files(store.applied_details.path) ^ detail_files_before)
    assert row_multiset(
        spark.read.parquet(*added_files), "agency_cd", "vendor_cd"
    ) == row_multiset([("AAAA", "X2"), ("BBBB", "X2")])
    assert [
        data_files(table.folder(other_partition))
        for table in (store.vendor_list, store.extract)
    ] == other_files_before
    assert row_multiset(store.extract.read(), "vendor_list") == row_multiset(
        [("X1,X2",), ("X1,X2",), ("X1",)]
    )


def assert_matches_full_rebuild(store, master_df):
    assert row_multiset(store.applied_details.read()) == row_multiset(
        optin.expand_rules(store.rule_log.read(), master_df)
    )
    assert row_multiset(store.vendor_list.read()) == row_multiset(
        optin.build_vendor_list(store.rule_log.read(), master_df)
    )
    assert row_multiset(store.extract.read()) == row_multiset(
        optin.vendor_extract(store.vendor_list.read())
    )


def test_new_rules_are_merged_without_reading_previous_rules(
    spark, lookups, store, monkeypatch
):
    load_rule_files(make_df(spark, "bundle_files", []), *lookups, store, D1)
    fail_on_read_df = store.accepted_rules().filter("assert_true(file_id < 0) IS NULL")
    monkeypatch.setattr(store, "accepted_rules", lambda: fail_on_read_df)
    files = delivery(
        "alpha",
        1,
        march(1),
        "NOR,**,**,AIR,X2,A",
        "NOR,XA,BBBB,AIR,X1,D",
        "NOR,XA,AAAA,AIR,X2,D",
    )
    load_rule_files(make_df(spark, "bundle_files", files), *lookups, store, D1)
    assert row_multiset(
        store.extract.read(), "agency_cd", "vendor_list"
    ) == row_multiset([("AAAA", "X1"), ("BBBB", "X2"), ("ZZZZ", "X1")])
    assert_matches_full_rebuild(store, optin.get_master_as_of(lookups[1], D1))


def test_refresh_after_interrupted_load_rolls_back_entire_delivery(
    spark, lookups, store
):
    files_df = make_df(
        spark,
        "bundle_files",
        delivery("alpha", 1, march(1), "NOR,**,**,AIR,X2,A", "NOR,**,**,AIR,X1,D"),
    )
    with stopped_before("runs"):
        load_rule_files(files_df, *lookups, store, D1)
    assert refresh(store.accepted_rules(), lookups[1], store, D2)
    assert (
        row_multiset(store.vendor_list.read(), "vendor_cd")
        == row_multiset(store.rule_log.read(), "vendor_cd")
        == row_multiset([("X1",)] * 2)
    )
    assert_matches_full_rebuild(store, optin.get_master_as_of(lookups[1], D2))
    assert find_new_deliveries(files_df, store).count() == 1
