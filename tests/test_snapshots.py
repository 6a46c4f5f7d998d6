"""Tests for snapshot processing. The malformed files and row count mismatches in this module are synthetic."""

from __future__ import annotations

from datetime import date

from feedworks.operators import snapshots
from feedworks.plans.dimension_load import HistoryStore, stage_snapshots
from tests.support import (
    row_multiset,
    make_df,
    make_members_df,
    snapshot,
    snapshot_name,
)


def test_archives_are_matched_to_marker_files(spark):
    no_marker, original, resend, marker_only = (
        snapshot_name("S", *day_hour) for day_hour in [(1, 4), (2, 4), (2, 5), (3, 4)]
    )
    file_names = [
        no_marker,
        original,
        f"{original}.tag",
        resend,
        f"{resend}.tag",
        f"{marker_only}.tag",
        snapshot_name("S", 32),
        "x.tag",
    ]
    ledger_df = snapshots.snapshot_ledger(
        make_df(spark, "file_name string", [(name,) for name in file_names])
    )
    assert row_multiset(
        ledger_df, "bundle", "status", "duplicate_reference_ind", "apply_order"
    ) == row_multiset(
        [
            (no_marker, "no_marker", "N", 1),
            (original, "ready", "Y", None),
            (resend, "ready", "N", 2),
            (marker_only, "no_data", "N", 3),
        ]
    )


def test_rows_are_counted_by_line_terminators(spark):
    members = {
        "whole.txt": "h\na\n\n",
        "whole.txt.aud": " 02\r\n",
        "cut.txt": "h\na\nb",
        "cut.txt.aud": "2",
        "empty.txt": "",
        "empty.txt.aud": "-1",
        "alone.txt": "h\n",
        "orphan.txt.aud": "1",
    }
    assert row_multiset(
        snapshots.check_sidecar_row_counts(make_members_df(spark, {"b": members})).drop(
            "bundle"
        )
    ) == row_multiset(
        [
            ("whole.txt", 2, 2, "ok"),
            ("cut.txt", 1, 2, "mismatch"),
            ("empty.txt", -1, None, "bad_sidecar"),
            ("alone.txt", 0, None, "no_sidecar"),
        ]
    )


def test_rejected_snapshot_blocks_only_its_own_source(spark):
    invalid_snapshot = snapshot() | {"Notes.txt": "no sidecar\n"}
    cases = {
        snapshot_name("A", 1, 3): (invalid_snapshot, "superseded"),
        snapshot_name("A", 1): (snapshot(), "accepted"),
        snapshot_name("A", 2): ({"readme": ""}, "rejected"),
        snapshot_name("A", 3): (snapshot(), "waiting"),
        snapshot_name("A", 4): (invalid_snapshot, "rejected"),
        snapshot_name("B", 3): (snapshot(), "accepted"),
    }
    validation_df = snapshots.validate_bundles(
        make_members_df(spark, {name: case[0] for name, case in cases.items()})
    )
    assert row_multiset(validation_df, "bundle", "verdict") == row_multiset(
        (name, case[1]) for name, case in cases.items()
    )


def test_staging_parses_lines_into_business_keys_and_attributes(
    spark, warehouse, scratch
):
    members = snapshot(
        AllCategories=["c.1,No. 1,01-02-22 10.11.12,"],
        Site=["s,a,x", "s,b,x", "t,a,x", "t,a,x", "short"],
        Creative=["1,C,one,url", "2,,two,"],
        CampaignSite=["C,s,home", "C,s,home", "C,t,cart", ",s,home"],
        CreativePosition=["1,top", "9,top"],
    )
    store = HistoryStore(spark, warehouse)
    staged_df = stage_snapshots(
        make_members_df(spark, {snapshot_name("S", 1): members}),
        store,
        date(2024, 3, 1),
        scratch,
    )
    assert row_multiset(
        staged_df, "dimension", "business_key", "attributes"
    ) == row_multiset(
        [
            ("categories", "c.1", "No. 1|^01-02-22 10:11:12|^"),
            ("site", "s", "b|^x"),
            ("site", "t", "a|^x"),
            ("creative", "1|^C|^s|^home|^top", "one|^url"),
            ("creative", "1|^C|^t|^cart|^top", "one|^url"),
            ("creative", "2|^|^|^|^", "two|^"),
        ]
    )
    assert row_multiset(
        store.quarantine.read(), "member", "line_no", "line"
    ) == row_multiset([("Site.txt", 6, "short")])
    assert row_multiset(
        store.findings.read(), "check_name", "occurrences"
    ) == row_multiset([("bad_lines", 1), ("repeated_keys", 1)])


def test_flattens_high_fanout_files_without_missing_or_duplicate_rows(spark, scratch):
    members = snapshot(
        Creative=[
            *(f"{creative_id},C,name," for creative_id in range(3)),
            "3,,no campaign,",
            "4,D,no site,",
        ],
        CampaignSite=[f"C,{site_id},page" for site_id in range(600)],
        CreativePosition=["0,top", "0,top", "0,bottom", "4,top"],
    )
    members_df = make_members_df(spark, {snapshot_name("S", 1): members})
    accepted_df = scratch.keep(
        snapshots.get_accepted_snapshots(snapshots.validate_bundles(members_df))
    )
    flattened_rows = row_multiset(snapshots.flatten_creatives(members_df, accepted_df))
    assert len(flattened_rows) == flattened_rows.total() == 4 * 600 + 2


def test_skewed_campaign_with_small_files_is_distributed_across_partitions(
    spark, scratch
):
    members = snapshot(
        Creative=[f"{creative_id},C,name," for creative_id in range(900)],
        CampaignSite=[f"C,{site_id},page" for site_id in range(900)],
        CreativePosition=[
            f"{creative_id},{position}"
            for creative_id in range(900)
            for position in range(5)
        ],
    )
    members_df = make_members_df(spark, {snapshot_name("S", 1): members})
    accepted_df = scratch.keep(
        snapshots.get_accepted_snapshots(snapshots.validate_bundles(members_df))
    )
    partition_ids_df = snapshots.flatten_creatives(members_df, accepted_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert 3 * max(partition_sizes) < sum(partition_sizes) == 900 * 900 * 5
