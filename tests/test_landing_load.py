"""Streaming tests that copy real manifests and Avro files into a monitored landing directory."""

from __future__ import annotations

import os
import shutil

import pytest

from feedworks.cli import main
from feedworks.plans.event_load import FactStore
from feedworks.sources.feeds import EVENTS, LABELS
from feedworks.streaming.events import DayCompleteness, WinningManifests
from feedworks.streaming.landing import LandingLoad
from tests.support import (
    row_multiset,
    data_files,
    make_manifest,
    march,
    stopped_before,
    text,
    write_tables,
)
from tests.test_event_load import (
    FOUR,
    ONE,
    THREE,
    TWO,
    build_inputs,
    write_landing_folder,
)


def manifest_path(feed, day, version=1):
    return make_manifest(feed.name, march(day), version=version)[0]


@pytest.fixture(scope="module")
def all_files(spark, tmp_path_factory):
    return write_landing_folder(build_inputs(spark), tmp_path_factory.mktemp("sent"))


@pytest.fixture
def deliver(all_files, tmp_path):
    def copy_to_landing(*paths):
        for path in paths:
            (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(all_files / path, tmp_path / "landing" / path)

    return copy_to_landing


@pytest.fixture
def tables(tmp_path):
    report = ("S", "totals.csv", 1, "report", text("day,imps,clicks", "2024-03-01,2,0"))
    return write_tables(
        tmp_path / "tables", placements=[(1, "s", "p", "t")], staged_files=[report]
    )


def test_landing_load_handles_out_of_order_deliveries_and_restarts(
    spark, tmp_path, warehouse, deliver, tables
):
    landing_dir = tmp_path / "landing"
    job = LandingLoad(spark, warehouse, str(landing_dir), tables)

    def run_landing_load():
        main(
            [
                "follow-landing",
                "--input",
                tables,
                "--files",
                str(landing_dir),
                "--output",
                warehouse,
            ],
            spark,
        )

    deliver(
        *(manifest_path(feed, day) for feed in (EVENTS, LABELS) for day in (1, 2)),
        "feeds/e1",
        "feeds/e2",
        "feeds/l2",
    )
    deliver(manifest_path(EVENTS, 3))
    (landing_dir / "manifests" / "notes.txt").write_text("no manifest")
    run_landing_load()
    assert row_multiset(
        job.summary(), "transaction_dt", "status", "files_missing", "impressions"
    ) == row_multiset(
        [(ONE, "short", 2, 0), (TWO, "short", 1, 1), (THREE, "open", 2, 0)]
    )

    # Day one's labels arrive after their manifest, with a much older modification time than the other files.
    deliver("feeds/l1")
    os.utime(landing_dir / "feeds" / "l1", (1, 1))
    day_two_files = [
        data_files(table.folder([TWO]))
        for table in (job.store.fact, job.store.ledger, job.day_status)
    ]
    for table in ("loads", "day_status"):
        with stopped_before(table):
            run_landing_load()
    run_landing_load()
    assert [
        data_files(table.folder([TWO]))
        for table in (job.store.fact, job.store.ledger, job.day_status)
    ] == day_two_files

    # An empty manifest supersedes the one for day two's only hour of events.
    (landing_dir / manifest_path(EVENTS, 2, version=3)).touch()
    deliver(manifest_path(EVENTS, 4))
    run_landing_load()
    assert row_multiset(job.summary()) == row_multiset(
        [
            (ONE, 2, 0, "short", 1, 1, 1, 0, 1),
            (TWO, 2, 1, "short", 1, 0, 0, 0, None),
            (THREE, 1, 0, "short", 2, 0, 0, 0, None),
            (FOUR, 1, 0, "open", 2, 0, 0, 0, None),
        ]
    )
    store = job.store
    assert row_multiset(
        store.audit.read(),
        "load_id",
        "transaction_dt",
        "target_impression_count",
        "rows_removed_count",
    ) == row_multiset([(1, TWO, 1, None), (2, ONE, 1, None), (3, TWO, 0, 1)])
    assert row_multiset(store.archive.read(), "transaction_dt") == row_multiset(
        [(TWO,)]
    )
    assert row_multiset(store.event_quarantine.read(), "fault") == row_multiset(
        zip(["held_back", "unknown_tag", "incomplete"])
    )
    assert row_multiset(
        store.ledger.read(), "duplicate_manifest_ind", "processed_flag"
    ) == row_multiset([*[("N", "Y")] * 5, ("Y", "Y"), ("N", "N"), (None, None)])
    expected_findings = {
        ("bad_manifest_name", "notes.txt"),
        ("missing_data_file", "feeds/absent"),
    }
    expected_findings.add(
        (
            "unreadable_manifest",
            manifest_path(EVENTS, 2, version=3).removeprefix("manifests/"),
        )
    )
    assert expected_findings < set(
        row_multiset(store.findings.read(), "check_name", "subject")
    )


def test_manifest_streams_process_new_manifests_after_restart(
    spark, tmp_path, warehouse, deliver, tables
):
    cli_args = [
        "--input",
        tables,
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        warehouse,
        "--run-date",
        str(FOUR),
    ]
    first_delivery = [
        manifest_path(EVENTS, 2),
        manifest_path(LABELS, 2),
        "feeds/e2",
        "feeds/l2",
    ]
    for delivery in (
        first_delivery,
        [manifest_path(EVENTS, 2, version=2), "feeds/resent", manifest_path(EVENTS, 3)],
    ):
        deliver(*delivery)
        for job in ("manifests", "days", "fact"):
            main(["stream", "--job", job, *cli_args], spark)
    latest_manifests_df = WinningManifests(
        spark, f"{warehouse}/streams/manifests"
    ).table.read()
    assert row_multiset(
        latest_manifests_df, "transaction_dt", "stamp", "versions"
    ) == row_multiset([(TWO, 2, 2), (TWO, 1, 1), (THREE, 1, 1)])
    assert row_multiset(
        DayCompleteness(spark, f"{warehouse}/streams/days").table.read()
    ) == row_multiset([(TWO, 2, "short"), (THREE, 1, "open")])
    assert row_multiset(
        FactStore(spark, f"{warehouse}/streams/fact").read_fact(),
        "transaction_dt",
        "impressions",
    ) == row_multiset([(TWO, 3)])
