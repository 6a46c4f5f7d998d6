from __future__ import annotations

import gzip
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedworks.frames import format_timestamp_columns
from feedworks.operators.dimensions import ADVERTISER, CAMPAIGN
from feedworks.operators.history import LINEAGE_COLUMNS
from feedworks.plans.dimension_load import (
    HistoryStore,
    load_dimensions,
    merge_campaign_history,
    purge_closed_rows,
    write_truncated_reports,
)
from feedworks.plans.priming import prime_dimensions
from feedworks.queries.definitions import sql_definition
from feedworks.queries.dimensions import dimension_load
from feedworks.sinks.tables import VersionedTable
from feedworks.sources.files import read_bundle_folder
from feedworks.sources.tables import SCHEMAS
from tests.stories import (
    DAYS,
    SCENARIOS,
    apply_snapshots_sequentially,
    scenario_snapshot,
)
from tests.support import (
    OPEN_END_TS,
    assert_matches_sql,
    row_multiset,
    data_files,
    make_df,
    march,
    make_members_df,
    pack_tar,
    snapshot,
    snapshot_name,
    connect_duckdb,
    stopped_before,
    stopped_inside,
    text,
    unpack_in_python,
    write_tables,
)

TODAY = date(2024, 3, 31)


@pytest.fixture
def store(spark, warehouse):
    return HistoryStore(spark, warehouse)


def inbox(spark, bundles, unmarked=()):
    archives = [
        (name, march(1), members if isinstance(members, bytes) else pack_tar(members))
        for name, members in bundles.items()
    ]
    return make_df(
        spark,
        "bundle_files",
        archives
        + [(f"{name}.tag", march(1), b"") for name in bundles if name not in unmarked],
    )


def scenario_inbox(spark, *snapshot_indices):
    return inbox(
        spark,
        {
            snapshot_name("S", DAYS[index]): scenario_snapshot(index)
            for index in snapshot_indices
        },
    )


def read_stored_history(store):
    return format_timestamp_columns(store.read().drop(*LINEAGE_COLUMNS))


def test_history_from_sample_bundles_matches_sql_reference(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    file_names = set(
        pq.read_table(input_dir / "bundle_files.parquet")["file_name"].to_pylist()
    )
    members = [
        member
        for member in unpack_in_python(input_dir, ".tar.gz")
        if f"{member[0]}.tag" in file_names
    ]
    # Bundles that are missing, unreadable or lack a marker file get only this placeholder member, so they are rejected.
    members += [
        (name, "placeholder", 0, "")
        for name in {name.removesuffix(".tag") for name in file_names}
    ]
    staged_dir = write_tables(
        tmp_path,
        staged_files=[(*member[:3], "snapshot", member[3]) for member in members],
    )
    assert_matches_sql(
        dimension_load(spark, str(input_dir)),
        connect_duckdb(staged_dir),
        sql_definition("history_repair"),
    )


def test_history_is_independent_of_bundle_batching_and_arrival_order(spark, store):
    loaded_indices = []
    for batch_indices in [(1, 2), (4,), (3,), (0,), ()]:
        load_dimensions(scenario_inbox(spark, *batch_indices), store, TODAY)
        loaded_indices = sorted([*loaded_indices, *batch_indices])
        assert (
            row_multiset(read_stored_history(store))
            == apply_snapshots_sequentially(loaded_indices)[0]
        )
    assert row_multiset(store.ledger.read(), "processed_flag") == row_multiset(
        [("Y",)] * len(DAYS)
    )


def test_orphan_marker_preserves_published_history_and_late_archive_is_backfilled(
    spark, store
):
    load_dimensions(scenario_inbox(spark, 0, 2), store, TODAY)
    load_dimensions(
        scenario_inbox(spark, 1)
        .filter("file_name LIKE '%.tag'")
        .union(scenario_inbox(spark, 3)),
        store,
        TODAY,
    )
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially([0, 2])[0]
    )
    assert row_multiset(
        store.findings.read().filter("check_name = 'history_held'"), "subject"
    ) == row_multiset([(snapshot_name("S", 9),)])
    load_dimensions(scenario_inbox(spark, 1, 3), store, TODAY)
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially([0, 1, 2, 3])[0]
    )


def test_seed_rows_are_compared_individually_and_superseded_snapshot_is_rolled_back(
    spark, store
):
    late_end_ts = "9999-12-31 23:59:59"
    seed_rows = [
        ("a|^x", "2020-01-01 00:00:00", late_end_ts),
        ("a|^x", "2022-01-01 00:00:00", OPEN_END_TS),
    ]
    seed_rows += [
        ("c|^x", "2022-01-01 00:00:00", late_end_ts),
        ("b|^x", "2022-01-01 00:00:00", "2024-03-08 04:00:00"),
    ]
    content = text(
        "h",
        *(
            "^".join([scenario, *row]).replace("|", "")
            for scenario in SCENARIOS
            for row in seed_rows
        ),
    )
    prime_dimensions(
        make_members_df(spark, {"S": {"advertiser.txt": content, "site.txt": content}}),
        store,
        TODAY,
    )
    superseded_df = inbox(spark, {snapshot_name("S", DAYS[1], hour=1): snapshot()})
    load_dimensions(scenario_inbox(spark, 0, 2).union(superseded_df), store, TODAY)
    for batch_indices, loaded_indices in [((1, 3), range(4)), ((4,), range(5))]:
        load_dimensions(scenario_inbox(spark, *batch_indices), store, TODAY)
        assert (
            row_multiset(read_stored_history(store))
            == apply_snapshots_sequentially(loaded_indices, primed=seed_rows)[0]
        )


def test_incremental_load_leaves_closed_rows_other_buckets_and_old_archives_untouched(
    spark, store, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def write_bundle(source, day):
        (inbox_dir / snapshot_name(source, day)).write_bytes(
            pack_tar(snapshot(Campaign=[f"1,C,day {day},IO"]))
        )
        (inbox_dir / f"{snapshot_name(source, day)}.tag").touch()

    for source, day in product("AB", (1, 2, 3)):
        write_bundle(source, day)
    load_dimensions(read_bundle_folder(spark, str(inbox_dir)), store, TODAY)
    table = store.tables[CAMPAIGN]
    (bucket,) = {
        row.bucket
        for row in table.read(placed=True).filter("source_cd = 'A'").collect()
    }
    unaffected_files = data_files(table.path) - data_files(
        table.folder([bucket, "none"])
    )
    assert len(unaffected_files) == 3

    write_bundle("A", 4)
    # Point the old archives at a nonexistent path so the job fails if it opens them.
    is_new = F.col("file_name") == snapshot_name("A", 4)
    location = F.when(is_new, F.col("location")).otherwise(f"file:{tmp_path}/gone")
    load_dimensions(
        read_bundle_folder(spark, str(inbox_dir)).withColumn("location", location),
        store,
        TODAY,
    )
    assert unaffected_files < data_files(table.path)
    assert row_multiset(spark.read.parquet(table.path), "source_cd") == row_multiset(
        [("A",)] * 4 + [("B",)] * 3
    )


def test_stores_and_reports_all_reopened_rows_regardless_of_count(spark, store):
    full_snapshot = snapshot(Advertiser=[f"{i},name,x" for i in range(100_500)])
    load_dimensions(
        inbox(
            spark,
            {
                snapshot_name("S", day): full_snapshot if day % 2 else snapshot()
                for day in (1, 2, 3)
            },
        ),
        store,
        TODAY,
    )
    reported_count = sum(
        gzip.decompress(part_file.read_bytes()).count(b"\n") - 1
        for part_file in data_files(store.reports)
    )
    assert reported_count == store.reopened.read().count() == 100_500
    write_truncated_reports(store.reopened.read(), store, TODAY, max_rows=100_000)
    assert row_multiset(
        store.findings.read().filter("check_name = 'report_cut_short'"), "occurrences"
    ) == row_multiset([(500,)])


def test_load_recovers_from_interrupted_writes(spark, store):
    load_dimensions(scenario_inbox(spark, 0, 1), store, TODAY)
    all_bundles_df = scenario_inbox(spark, *range(len(DAYS)))
    for table_name in ("site", "snapshot_ledger", "loads"):
        with stopped_before(table_name):
            load_dimensions(all_bundles_df, store, TODAY)
    with stopped_inside(store.tables[ADVERTISER]):
        load_dimensions(all_bundles_df, store, TODAY)
    load_dimensions(all_bundles_df, store, TODAY)

    expected_history, expected_reopened = apply_snapshots_sequentially(range(len(DAYS)))
    assert row_multiset(read_stored_history(store)) == expected_history
    (report_file,) = data_files(store.reports)
    header, *lines = gzip.decompress(report_file.read_bytes()).decode().splitlines()
    assert header == "source_cd|advertiser_cd|effective_ts|discontinue_ts"
    assert lines == sorted(
        f"S|{key}|{start}|{end}" for _, _, key, _, start, end in expected_reopened
    )


def test_retry_picks_up_new_bundles_and_in_order_load_reads_only_current_run(
    spark, store, monkeypatch
):
    load_dimensions(scenario_inbox(spark, 0, 2), store, TODAY)
    with stopped_before("loads"):
        load_dimensions(scenario_inbox(spark, 3), store, TODAY)
    load_dimensions(scenario_inbox(spark, 1, 3), store, TODAY)
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially(range(4))[0]
    )
    original_read_run = store.members.read_run
    runs_read = set()
    monkeypatch.setattr(
        store.members,
        "read_run",
        lambda run: runs_read.add(run) or original_read_run(run),
    )
    load_dimensions(scenario_inbox(spark, 4), store, TODAY)
    assert (runs_read, row_multiset(read_stored_history(store))) == (
        {"load-3"},
        apply_snapshots_sequentially(range(5))[0],
    )


def test_bundle_removed_after_failed_load_is_rolled_back(spark, store):
    load_dimensions(scenario_inbox(spark, 0, 1), store, TODAY)
    with stopped_before("loads"):
        load_dimensions(scenario_inbox(spark, 2), store, TODAY)
    load_dimensions(scenario_inbox(spark), store, TODAY)
    assert (
        row_multiset(read_stored_history(store))
        == apply_snapshots_sequentially([0, 1])[0]
    )
    assert (store.ledger.read().count(), store.reopened.read().count()) == (2, 0)


def test_source_is_blocked_at_first_invalid_bundle_and_resumes_once_fixed(spark, store):
    valid_bundles = {
        snapshot_name(source, day): snapshot(Site=[f"s,{day},x"])
        for source in "AB"
        for day in (1, 2, 3)
    }
    # Synthetic corruption: replace one bundle with bytes that are not a valid archive.
    bundles_with_corruption = valid_bundles | {snapshot_name("A", 2): b"no archive"}

    load_dimensions(
        inbox(spark, bundles_with_corruption, unmarked=[snapshot_name("B", 3)]),
        store,
        TODAY,
    )
    assert row_multiset(read_stored_history(store), "source_cd") == row_multiset(
        [("A",), ("B",), ("B",)]
    )
    assert row_multiset(store.findings.read(), "check_name", "subject") == row_multiset(
        [
            ("unreadable_archive", snapshot_name("A", 2)),
            ("rejected_snapshot", snapshot_name("A", 2)),
            ("waiting_snapshot", snapshot_name("A", 3)),
            ("rejected_snapshot", snapshot_name("B", 3)),
        ]
    )
    load_dimensions(inbox(spark, valid_bundles), store, TODAY)
    assert read_stored_history(store).count() == 6


def test_load_extends_seeded_history_aligns_creatives_and_purges_expired_rows(
    spark, store
):
    seed_files = {
        "campaign.txt": text("h", f"1^C^Spring^IO^2024-04-01 00:00:00^{OPEN_END_TS}"),
        "site.txt": text(
            "h",
            f"s^old^x^2020-01-01 00:00:00^{OPEN_END_TS}",
            "t^gone^x^2019-01-01 00:00:00^2020-01-01 00:00:00",
        ),
    }
    prime_dimensions(make_members_df(spark, {"S": seed_files}), store, TODAY)
    bundles = {
        snapshot_name("S", day): snapshot(
            Campaign=["1,C,Spring,IO"], Creative=[f"7,C,{name},"], Site=["s,new,x"]
        )
        for day, name in [(15, "draft"), (16, "final")]
    }
    load_dimensions(inbox(spark, bundles), store, TODAY)
    assert row_multiset(
        read_stored_history(store), "attributes", "effective_ts", "discontinue_ts"
    ) == row_multiset(
        [
            ("C|^Spring|^IO", "2024-04-01 00:00:00", OPEN_END_TS),
            ("final|^", "2024-04-01 00:00:00", OPEN_END_TS),
            ("old|^x", "2020-01-01 00:00:00", "2024-03-15 04:00:00"),
            ("new|^x", "2024-03-15 04:00:00", OPEN_END_TS),
        ]
    )
    assert row_multiset(
        store.tables[CAMPAIGN].read(), *CAMPAIGN.fields
    ) == row_multiset([("1", "C", "Spring", "IO")])


def test_purge_retains_rows_at_cutoff_and_rewrites_only_tables_with_retention(
    spark, store, warehouse
):
    lines = [
        f"k^a^b^2018-01-01 00:00:00^{end}"
        for end in ("2021-02-27 23:59:59", "2021-02-28 00:00:00", OPEN_END_TS, "")
    ]
    prime_dimensions(
        make_members_df(
            spark,
            {"S": dict.fromkeys(["site.txt", "advertiser.txt"], text("h", *lines))},
        ),
        store,
        TODAY,
    )
    files_before = {
        dimension: data_files(table.path) for dimension, table in store.tables.items()
    }
    purge_closed_rows(store, TODAY)
    assert row_multiset(store.read(), "dimension") == row_multiset(
        [("site",)] * 2 + [("advertiser",)] * 3
    )
    assert [
        dimension.name
        for dimension, table in store.tables.items()
        if data_files(table.path) != files_before[dimension]
    ] == ["site"]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in data_files(warehouse)
            if "site" in file.parts
        )
        == 2
    )
    assert store.quarantine.read().count() == 2


def test_snapshot_merge_is_idempotent(spark, warehouse):
    start = datetime(2020, 1, 1)
    end = datetime(9999, 12, 31)
    rows = [
        ("S", 1, None, "IO"),
        ("S", 2, "old", "IO"),
        ("S", 3, "gone", "IO"),
        ("other", 4, "untouched", "IO"),
    ]
    members_df = make_members_df(
        spark,
        {
            snapshot_name("S", 15): snapshot(
                Campaign=["1,C,,IO", "2,C,new,IO", "05,C,bad id,IO"]
            )
        },
    )
    target = VersionedTable(spark, warehouse, SCHEMAS["campaign_history"])
    merge_campaign_history(
        make_df(spark, "campaign_history", [(*row, start, end) for row in rows * 2]),
        members_df,
        target,
    )
    merge_campaign_history(target.current().read(), members_df, target)
    assert row_multiset(
        target.current().read(), "campaign_name", "effective_ts", "discontinue_ts"
    ) == row_multiset(
        [
            (None, start, end),
            ("old", start, march(15, 4)),
            ("new", march(15, 4), end),
            ("gone", start, march(15, 4)),
            ("untouched", start, end),
        ]
    )
