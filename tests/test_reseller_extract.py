from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from feedworks.plans.priming import append_audit_history
from feedworks.plans.reseller_extract import (
    ResellerInputs,
    ResellerStore,
    send_extracts,
)
from tests.support import row_multiset, data_files, make_df, march, stopped_before, text

OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)
FIRST_RUN = date(2024, 3, 9)
LAST_RUN = date(2024, 3, 12)


@pytest.fixture
def inputs(spark):
    fact_rows = [
        (date(2024, 3, 7), "AB12", 1, 5, 1),
        (date(2024, 3, 7), "AB12", 1, 2, 0),
        (date(2024, 3, 8), None, 1, 3, 0),
        (date(2024, 3, 9), "AB12", 2, 9, 9),
    ]
    campaigns = [
        ("S", 1, "Autumn", "IO"),
        ("S", 1, "Spring|Sale", "IO"),
        ("S", 2, "Not ours", "other"),
    ]
    return ResellerInputs(
        make_df(
            spark,
            "transaction_dt date, pcc string, campaign_id bigint, impressions bigint, clicks bigint",
            fact_rows,
        ),
        make_df(
            spark,
            "order_history",
            [
                ("IO", None, "ADV", "Acme", None, OPEN_END_TIMESTAMP),
                ("other", "x", "ADV", "ACME", None, OPEN_END_TIMESTAMP),
            ],
        ),
        make_df(
            spark,
            "campaign_history",
            [(*campaign, None, OPEN_END_TIMESTAMP) for campaign in campaigns],
        ),
        make_df(
            spark,
            "agency_master",
            [
                (
                    "AB12",
                    date(2024, 3, 10),
                    1,
                    "c",
                    "Master Travel",
                    None,
                    "NOR",
                    march(9),
                )
            ],
        ),
        make_df(
            spark,
            "agency_cd string, agency_name string, country_cd string, ingest_ts timestamp_ntz",
            [("AB12", "Profile Travel", "XP", march(day)) for day in (9, 11)],
        ),
    )


def test_extracts_are_validated_written_and_audited_idempotently(
    spark, inputs, warehouse
):
    store = ResellerStore(spark, warehouse, "Acme")
    with stopped_before("extract_audit"):
        send_extracts(inputs, store, LAST_RUN, since=FIRST_RUN)
    send_extracts(inputs, store, LAST_RUN, since=FIRST_RUN)
    files_before_rerun = data_files(store.outbox)
    send_extracts(inputs, store, LAST_RUN, since=FIRST_RUN)

    assert data_files(store.outbox) == files_before_rerun
    header = "|".join(store.sent_rows.read().columns[:-1])
    assert {file.parent.name: file.read_text() for file in files_before_rerun} == {
        "file_name=PCC_IMPRESSIONS_20240309-0300": text(
            header, '2024-03-07|AB12|1|"Spring|Sale"|""|ADV|Master Travel|XP|7|1'
        ),
        "file_name=PCC_IMPRESSIONS_20240310-0300": text(
            header, '2024-03-08||1|"Spring|Sale"|""|ADV|||3|0'
        ),
    }
    # Daylight saving time begins in Chicago on 10 March.
    assert row_multiset(
        store.audit.read(), "job_run_ts", "row_count", "impressions"
    ) == row_multiset([(march(9, 9), 1, 7), (march(10, 8), 1, 3)])
    assert row_multiset(
        store.findings.read(), "check_name", "severity", "subject"
    ) == row_multiset(
        [
            ("empty_extract", "error", "2024-03-09"),
            ("not_loaded", "error", "2024-03-10"),
            *[("stale_agency_source", "warning", "master")] * 2,
        ]
    )


def test_extract_is_not_resent_after_audit_row_is_purged(spark, inputs, warehouse):
    store = ResellerStore(spark, warehouse, "Acme")
    date_past_retention = date(2024, 7, 1)
    send_extracts(inputs, store, date_past_retention, since=FIRST_RUN)
    files_before_rerun = data_files(store.outbox)
    send_extracts(inputs, store, date_past_retention, since=FIRST_RUN)
    assert store.audit.read().isEmpty()
    assert (
        len(files_before_rerun) == 2 and data_files(store.outbox) == files_before_rerun
    )


def test_rejects_date_without_load_audit(spark, inputs, warehouse):
    metrics_schema = "target_rows_loaded_count int, outside_impression_count int, target_impression_count int"
    audit_df = make_df(
        spark,
        f"load_id int, transaction_dt date, {metrics_schema}",
        [(1, date(2024, 3, 7), 2, 10, 7)],
    )
    store = ResellerStore(spark, warehouse, "Acme")
    send_extracts(
        replace(inputs, load_audit=audit_df), store, date(2024, 3, 10), since=FIRST_RUN
    )
    assert row_multiset(
        store.sent(), "transaction_dt", "impression_difference"
    ) == row_multiset([(date(2024, 3, 7), 3)])
    assert row_multiset(
        store.findings.read().filter("check_name = 'not_loaded'"), "subject"
    ) == row_multiset([("2024-03-08",)])


def test_audit_history_is_appended_once_and_purged_after_retention(
    spark, inputs, warehouse
):
    lines = [
        "Acme,2023-12-10 00:00:00,on the cutoff,1",
        "Acme,2023-12-09 23:59:59,too old,1",
        "Acme,,no time,",
        "bad line",
    ]
    landing_df = make_df(
        spark,
        "landing_files",
        [("history/extract_audit.csv", march(1), text("h", *lines))],
    )
    store = ResellerStore(spark, warehouse, "Acme")
    append_audit_history(landing_df, warehouse, FIRST_RUN)
    assert row_multiset(
        store.findings.read(), "check_name", "occurrences"
    ) == row_multiset([("rows_loaded", 3), ("rows_in_table", 3), ("bad_lines", 1)])
    send_extracts(inputs, store, FIRST_RUN)
    append_audit_history(landing_df, warehouse, FIRST_RUN)
    assert row_multiset(store.audit.read(), "file_name") == row_multiset(
        [("on the cutoff",), ("no time",), ("PCC_IMPRESSIONS_20240309-0300",)]
    )
