from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq

from feedworks.operators import optin
from feedworks.plans.applied_details import AppliedDetailsTable
from feedworks.streaming.agencies import AgencyRefresh
from tests.support import row_multiset, data_files, make_df, stopped_before
from tests.test_optin import master, rule_log

D1, D2, D3, D4 = (date(2024, 3, day) for day in (1, 2, 3, 4))


def test_details_keep_inserted_date_until_unmatched_across_retries(spark, warehouse):
    rule_log_df = rule_log(spark, "NOR,**,**,AIR,X1,A", "NOR,XB,**,AIR,X1,D")
    job = AgencyRefresh(spark, warehouse, rule_log_df, buckets=2)
    all_agencies = ["AAAA/XB", "BBBB/XA", "CCCC/XA"]
    job.apply_batch(master(spark, {D1: ["AAAA/XA", "BBBB/XA", "CCCC/XA"]}), 0)
    # AAAA changes country within its region; BBBB is removed and re-added in the same batch.
    second_batch_df = master(spark, {D2: ["AAAA/XB", "CCCC/XA"], D3: all_agencies})
    with stopped_before("list"):
        job.apply_batch(second_batch_df, 1)
    job.apply_batch(second_batch_df, 1)
    assert row_multiset(
        job.details.read(), "agency_cd", "file_id", "inserted_dt"
    ) == row_multiset(
        [("AAAA", 1, D1), ("AAAA", 2, D2), ("BBBB", 1, D3), ("CCCC", 1, D1)]
    )
    assert row_multiset(job.vendor_list.read()) == row_multiset(
        optin.build_vendor_list(
            rule_log_df, optin.get_master_as_of(second_batch_df, D3)
        )
    )
    assert row_multiset(
        job.history.read(), "refresh_dt", "agency_cd", "change"
    ) == row_multiset(
        [(D2, "AAAA", "add"), (D2, "BBBB", "delete"), (D3, "BBBB", "add")]
    )

    files_before = data_files(job.details.path), data_files(job.vendor_list.path)
    job.apply_batch(
        master(
            spark,
            {D1: ["ZZZZ/XA"], D4: all_agencies * 2, date(2024, 6, 1): all_agencies},
        ),
        2,
    )
    assert (
        data_files(job.details.path),
        data_files(job.vendor_list.path),
    ) == files_before
    assert row_multiset(job.history.read(), "refresh_dt") == row_multiset([(D3,)])
    assert row_multiset(job.findings.read(), "check_name", "subject") == row_multiset(
        [("stale_master_rows", str(D1))]
    )


def test_detail_scans_and_rewrites_are_pruned_by_agency_not_customer(spark, warehouse):
    details = AppliedDetailsTable(spark, warehouse, buckets=16)
    literal_columns = (
        "1L AS customer_id",
        "1L AS line_id",
        *(f"'x' AS {name}" for name in (*optin.VENDOR_KEY, "action_cd", "scope")),
    )
    details.replace(
        spark.range(320_000).selectExpr(
            "id div 6400 AS file_id", "hex(id % 6400) AS agency_cd", *literal_columns
        )
    )
    closed_agencies_df = make_df(
        spark, "customer_id bigint, agency_cd string", [(1, "AB")]
    )

    scan_df = details.scan_for(closed_agencies_df)
    assert len(scan_df.collect()) == 50
    rows_scanned = (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
    )
    assert rows_scanned.value() <= 2500

    files_before = data_files(warehouse)
    details.changed(
        details.of_agencies(closed_agencies_df), details.read([]), 1
    ).write()
    (rewritten_file,) = data_files(warehouse) - files_before
    assert pq.read_metadata(rewritten_file).num_rows < 320_000 / 10
    assert details.read().count() == 320_000 - 50


def test_runs_reuse_partitions_and_reruns_are_idempotent(spark, warehouse, monkeypatch):
    monkeypatch.setattr("feedworks.plans.applied_details.INSERT_SLOTS", 2)
    details = AppliedDetailsTable(spark, warehouse, buckets=1)

    def make_details_df(*file_ids):
        rows = [
            (file_id, 1, "AAAA", 1, "AIR", "X1", "A", "region") for file_id in file_ids
        ]
        return make_df(spark, optin.DETAIL_SCHEMA, rows)

    details.replace(make_details_df(0))
    for run_number in (1, 2, 3, 3):
        details.changed(
            make_details_df(), make_details_df(run_number), run_number
        ).write()
    details.changed(make_details_df(1), make_details_df(4), 4).write()
    assert row_multiset(details.read(), "file_id") == row_multiset(zip([0, 2, 3, 4]))
    assert len(details.partitions()) == len(data_files(warehouse)) == 3
