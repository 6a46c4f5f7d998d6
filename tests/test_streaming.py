"""Verify that streaming jobs match the batch result despite out-of-order input and mid-batch failures."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from feedworks.frames import format_timestamp_columns
from feedworks.operators import manifests
from feedworks.operators.history import LINEAGE_COLUMNS
from feedworks.operators.optin import get_master_as_of
from feedworks.plans.event_load import EventInputs
from feedworks.queries import RUN_DATE
from feedworks.queries.definitions import sql_definition
from feedworks.session import ROCKSDB_STATE_SETTINGS
from feedworks.sources.feeds import EVENTS, LABELS, TableFeeds
from feedworks.sources.tables import read_table, staged_members, stream_table
from feedworks.streaming import runner
from feedworks.streaming.dimensions import ContinuousHistory
from feedworks.streaming.events import (
    ContinuousFact,
    DayCompleteness,
    HourlyDelivery,
    WinningManifests,
)
from feedworks.streaming.optin import ContinuousVendorList
from feedworks.streaming.shopping import ContinuousMatches
from tests.odd_tables import EdgeCaseTableGenerator
from tests.stories import DAYS, apply_snapshots_sequentially, scenario_snapshot
from tests.support import (
    assert_matches_sql,
    row_multiset,
    data_files,
    make_event,
    make_df,
    make_manifest,
    march,
    snapshot_name,
    connect_duckdb,
    stopped_before,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tables():
    return EdgeCaseTableGenerator(2).tables()


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def feed(spark, tables, tmp_path, monkeypatch):
    """Return a helper that streams tables to a job in three random chunks, failing the second batch after its writes."""
    original_start = runner.start
    failed_batch_ids = []

    def start_with_failure(stream, handle_batch, root, **options):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise InterruptedError("stopped for the test")

        return original_start(stream, handle_and_fail, root, **options)

    def stream_in_chunks(start_job, *table_names):
        shuffled_rows = {
            name: Random(4).sample(tables[name], len(tables[name]))
            for name in table_names
        }

        def run_job():
            start_job(
                *(stream_table(spark, str(tmp_path), name) for name in table_names)
            ).awaitTermination()

        for chunk_index in range(3):
            for name in table_names:
                write_rows(
                    tmp_path / f"{name}.parquet" / f"{chunk_index}.parquet",
                    name,
                    shuffled_rows[name][chunk_index::3],
                )
            if chunk_index == 1:
                with pytest.raises(Exception, match="stopped for the test"):
                    run_job()
            run_job()

    monkeypatch.setattr(runner, "start", start_with_failure)
    return stream_in_chunks


@pytest.fixture
def rows_read(monkeypatch):
    """Return a helper that applies batches to a job and counts the rows each batch reads from the given tables."""
    row_counts = []

    def instrument_read(original_read):
        def read_and_count(*partitions, **options):
            df = original_read(*partitions, **options)
            row_counts[-1] += df.count()
            return df

        return read_and_count

    def count_rows_read(job, tracked_tables, batches):
        with monkeypatch.context() as patch:
            for table in tracked_tables:
                patch.setattr(table, "read", instrument_read(table.read))
            for batch_id, batch_df in enumerate(batches):
                row_counts.append(0)
                job.apply_batch(batch_df, batch_id)
        return row_counts

    return count_rows_read


def check(result_df, folder, query_name):
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, connect_duckdb(folder), sql_definition(query_name))


def test_winning_manifests_matches_batch_result(spark, warehouse, folder, feed):
    job = WinningManifests(spark, warehouse)
    feed(job.start, "landing_files")
    check(job.table.read(), folder, "stream_manifest_ledger")


def test_day_completeness_matches_batch_result(spark, warehouse, folder, feed):
    job = DayCompleteness(spark, warehouse)
    feed(job.start, "landing_files")
    check(job.table.read(), folder, "stream_day_completeness")


def test_continuous_fact_matches_batch_result(spark, warehouse, folder, feed):
    job = ContinuousFact(
        spark, warehouse, lambda: EventInputs.from_tables(spark, folder)
    )
    feed(job.start, "landing_files")
    check(job.store.read_fact().drop("load_dt"), folder, "stream_late_restatement")


def test_hourly_delivery_matches_batch_result(spark, warehouse, folder, feed):
    job = HourlyDelivery(
        spark, warehouse, lambda: read_table(spark, folder, "landing_files")
    )
    feed(job.start, "ad_events")
    check(job.table.read(), folder, "stream_campaign_delivery")


def test_events_are_counted_only_while_file_is_in_current_manifest(spark, warehouse):
    landing_rows = [(f"feeds/{name}", march(1), "") for name in ("first", "resent")]
    job = HourlyDelivery(
        spark, warehouse, lambda: make_df(spark, "landing_files", landing_rows)
    )
    job.apply_batch(
        make_df(spark, "ad_events", [make_event(1, march(1), "feeds/first")] * 2), 0
    )
    assert job.table.read().isEmpty()
    landing_rows.append(make_manifest(EVENTS.name, march(1), ["first"]))
    job.apply_batch(
        make_df(spark, "ad_events", [make_event(1, march(2), "feeds/resent")]), 1
    )
    assert row_multiset(job.table.read(), "hour_start", "impressions") == row_multiset(
        [(march(1), 2)]
    )
    landing_rows.append(make_manifest(EVENTS.name, march(1), ["resent"], version=2))
    job.apply_batch(make_df(spark, "ad_events", []), 2)
    assert row_multiset(
        spark.read.parquet(job.table.path), "hour_start", "impressions"
    ) == row_multiset([(march(2), 1)])


def test_event_batch_reads_manifests_only_for_changed_days(spark, warehouse, scratch):
    landing_rows = [
        make_manifest(EVENTS.name, march(1), ["a"]),
        *((f"feeds/{name}", march(1), "") for name in "ab"),
    ]
    unreadable_paths = []

    def read_landing():
        content_col = F.when(
            F.col("path").isin(unreadable_paths), F.raise_error("opened again")
        ).otherwise(F.col("content"))
        return scratch.keep(make_df(spark, "landing_files", landing_rows)).withColumn(
            "content", content_col
        )

    job = HourlyDelivery(spark, warehouse, read_landing)
    job.apply_batch(
        make_df(spark, "ad_events", [make_event(1, march(1), "feeds/a")]), 0
    )
    unreadable_paths.append(landing_rows[0][0])
    landing_rows.append(make_manifest(EVENTS.name, march(2), ["b"]))
    job.apply_batch(
        make_df(
            spark,
            "ad_events",
            [make_event(1, march(1), "feeds/a"), make_event(2, march(2), "feeds/b")],
        ),
        1,
    )
    assert row_multiset(job.table.read(), "hour_start", "impressions") == row_multiset(
        [(march(1), 2), (march(2), 1)]
    )
    landing_rows.pop()
    job.apply_batch(make_df(spark, "ad_events", []), 2)
    assert row_multiset(job.table.read(), "hour_start", "impressions") == row_multiset(
        [(march(1), 2)]
    )


def test_event_batch_reads_totals_without_rescanning_earlier_batches(
    spark, warehouse, rows_read
):
    file_names = ["a", "b", "a", "c"]
    landing_rows = [
        make_manifest(EVENTS.name, march(1), file_names),
        *((f"feeds/{name}", march(1), "") for name in "abc"),
    ]
    job = HourlyDelivery(
        spark, warehouse, lambda: make_df(spark, "landing_files", landing_rows)
    )
    batches = [
        make_df(spark, "ad_events", [make_event(1, march(1), f"feeds/{name}")])
        for name in file_names
    ]
    assert rows_read(job, [job.table, job.file_hours], batches) == [0, 1, 1, 1]
    assert row_multiset(
        job.table.read(), "hour_start", "event_rows", "impressions", "clicks"
    ) == row_multiset([(march(1), 4, 4, 0)])


def test_retrying_interrupted_batch_does_not_double_count(spark, warehouse):
    landing_df = make_df(
        spark,
        "landing_files",
        [make_manifest(EVENTS.name, march(1), ["a"]), ("feeds/a", march(1), "")],
    )
    job = HourlyDelivery(spark, warehouse, lambda: landing_df)
    events_df = make_df(spark, "ad_events", [make_event(1, march(1), "feeds/a")])
    with stopped_before("files"):
        job.apply_batch(events_df, 0)
    job.apply_batch(events_df, 0)
    assert row_multiset(job.table.read(), "impressions") == row_multiset([(1,)])


def test_shopping_batch_reads_only_affected_rows_regardless_of_daily_volume(
    spark, warehouse, tmp_path, monkeypatch
):
    job = ContinuousMatches(spark, warehouse)
    request_ids = Random(1).sample(range(2**62), 30)
    original_read = job.table.read
    stored_rows_read = []
    state_rows_updated = []

    def read_and_count(*partitions, **options):
        stored_rows_read.append(original_read(*partitions, **options).count())
        return original_read(*partitions, **options)

    monkeypatch.setattr(job.table, "read", read_and_count)
    max_fare = Decimal("9999999999999999.99")
    for batch_index, batch_request_ids in enumerate(
        [request_ids[:10], request_ids[10:20], request_ids[20:], request_ids[:1]]
    ):
        requests = [
            {"request_id": request_id, "shop_dttm": march(1)}
            for request_id in batch_request_ids
        ]
        write_rows(
            tmp_path / "shop_requests.parquet" / f"{batch_index}",
            "shop_requests",
            requests,
        )
        offers = [
            request | {"carrier_cd": "XX", "fare": max_fare} for request in requests * 2
        ]
        write_rows(
            tmp_path / "shop_responses.parquet" / f"{batch_index}",
            "shop_responses",
            offers,
        )
        query = job.start(
            *(
                stream_table(spark, str(tmp_path), name)
                for name in ("shop_requests", "shop_responses")
            )
        )
        query.awaitTermination()
        state_rows_updated.append(query.lastProgress.stateOperators[0].numRowsUpdated)
    assert (state_rows_updated, stored_rows_read) == ([10, 10, 10, 1], [0, 0, 0, 10])
    assert row_multiset(
        original_read(), "request_id", "offers", "lowest_fare"
    ) == row_multiset(zip(request_ids, [4] + [2] * 29, [max_fare] * 30, strict=True))


def test_continuous_history_matches_batch_result(spark, warehouse, folder, feed):
    job = ContinuousHistory(spark, warehouse)
    feed(
        lambda files_df: job.start(staged_members(files_df, "snapshot")), "staged_files"
    )
    check(
        format_timestamp_columns(job.table.read().drop(*LINEAGE_COLUMNS)),
        folder,
        "stream_dimension_history",
    )


def test_continuous_vendor_list_matches_batch_result(spark, warehouse, folder, feed):
    job = ContinuousVendorList(
        spark,
        warehouse,
        get_master_as_of(read_table(spark, folder, "agency_master"), RUN_DATE),
    )
    feed(job.start, "optin_rules")
    check(job.table.read(), folder, "stream_optin_list")


def test_shopping_stream_matches_batch_result(spark, warehouse, folder, feed):
    job = ContinuousMatches(spark, warehouse)
    feed(job.start, "shop_requests", "shop_responses")
    check(job.table.read(), folder, "stream_shopping_match")


def test_history_reflects_late_bundles_and_resends_after_each_batch(
    spark, warehouse, tmp_path
):
    def make_bundle(day_index):
        return [
            (snapshot_name("S", DAYS[day_index]), name, 1, "snapshot", content)
            for name, content in scenario_snapshot(day_index).items()
        ]

    def make_incomplete_resend(day_index):
        return [
            (snapshot_name("S", DAYS[day_index], hour=9), "Site.txt", 1, "snapshot", "")
        ]

    job = ContinuousHistory(spark, warehouse)
    steps = [
        (make_bundle(1) + make_bundle(2) + make_bundle(4) + make_bundle(3)[:5], [1, 2]),
        (make_bundle(3)[5:], [1, 2, 3, 4]),
        (make_incomplete_resend(3), [1, 2]),
        (make_bundle(0), [0, 1, 2]),
        (make_incomplete_resend(0), []),
    ]
    for batch_index, (rows, accepted_indices) in enumerate(steps):
        write_rows(
            tmp_path / "staged_files.parquet" / f"{batch_index}.parquet",
            "staged_files",
            rows,
        )
        job.start(
            staged_members(
                stream_table(spark, str(tmp_path), "staged_files"), "snapshot"
            )
        ).awaitTermination()
        assert (
            row_multiset(
                format_timestamp_columns(job.table.read().drop(*LINEAGE_COLUMNS))
            )
            == apply_snapshots_sequentially(accepted_indices)[0]
        )


def test_day_restated_with_no_files_is_archived_once_and_cleared(spark, warehouse):
    feeds = TableFeeds(
        make_df(spark, "ad_events", [make_event(1, march(1), "feeds/e")]),
        make_df(spark, "auction_labels", []),
    )
    landing_df = make_df(
        spark, "landing_files", [("feeds/e", march(1), ""), ("feeds/l", march(1), "")]
    )
    job = ContinuousFact(
        spark,
        warehouse,
        lambda: EventInputs(
            landing_df, feeds, make_df(spark, "placements", [(1, "s", "p", "t")])
        ),
    )
    batches = [
        [
            make_manifest(EVENTS.name, march(1), ["e"]),
            make_manifest(LABELS.name, march(1), ["l"]),
        ],
        [make_manifest(EVENTS.name, march(2))],
        [make_manifest(EVENTS.name, march(1), version=2)],
    ]
    row_counts = []
    for batch_id in (0, 1, 1, 2, 2):
        job.apply_batch(
            manifests.parse_manifests(
                make_df(spark, "landing_files", batches[batch_id])
            ),
            batch_id,
        )
        row_counts.append(
            (job.store.read_fact().count(), job.store.archive.read().count())
        )
    assert row_counts == [(0, 0), (1, 0), (1, 0), (0, 1), (0, 1)]


def test_replay_delivers_all_rows_across_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream_df = runner.replay(
        spark.range(0, 100, numPartitions=1), str(tmp_path / "files")
    )
    runner.start(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    ).awaitTermination()
    assert sorted(batch_sizes) == [32, 34, 34]


def test_request_matching_uses_aggregation_with_rocksdb_state_store(
    spark, warehouse, tmp_path
):
    isolated_spark = spark.newSession()
    for config_key in ROCKSDB_STATE_SETTINGS:
        isolated_spark.conf.unset(config_key)
    job = ContinuousMatches(isolated_spark, warehouse)
    request_key = {"request_id": 1, "shop_dttm": march(1)}
    request = request_key | {"origin": "AAA"}
    state_operators = set()
    files_by_batch = []
    batches = [
        ([], [("XX", 5), ("YY", 7)]),
        ([request], [("XX", 3), ("XX", 3)]),
        ([request], []),
    ]
    for batch_index, (requests, fares) in enumerate(batches):
        offers = [
            request_key | {"carrier_cd": carrier, "fare": Decimal(fare)}
            for carrier, fare in fares
        ]
        write_rows(
            tmp_path / "shop_requests.parquet" / f"{batch_index}",
            "shop_requests",
            requests,
        )
        write_rows(
            tmp_path / "shop_responses.parquet" / f"{batch_index}",
            "shop_responses",
            offers,
        )
        query = job.start(
            *(
                stream_table(isolated_spark, str(tmp_path), name)
                for name in ("shop_requests", "shop_responses")
            )
        )
        query.awaitTermination()
        (state_operator,) = query.lastProgress.stateOperators
        state_operators.add(
            (
                state_operator.operatorName,
                "rocksdbGetCount" in state_operator.customMetrics,
            )
        )
        files_by_batch.append(data_files(job.table.path))
    assert state_operators == {("stateStoreSave", True)}
    assert [
        isolated_spark.conf.get(config_key, None)
        for config_key in ROCKSDB_STATE_SETTINGS
    ] == [None, None]
    assert not files_by_batch[0] and files_by_batch[1] == files_by_batch[2]
    matches = row_multiset(
        job.table.read(), "carrier_cd", "origin", "destination", "offers", "lowest_fare"
    )
    assert matches == row_multiset(
        [("XX", "AAA", None, 3, Decimal(3)), ("YY", "AAA", None, 1, Decimal(7))]
    )
