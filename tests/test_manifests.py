"""The malformed manifest names and contents in this module are synthetic test data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from feedworks.operators import manifests
from feedworks.plans.event_load import FactStore, catch_up_day_control
from feedworks.sources.feeds import EVENTS, LABELS
from tests.support import row_multiset, make_df, make_manifest, march


def parse_manifest_files(spark, files):
    return manifests.parse_manifests(make_df(spark, "landing_files", files))


def make_full_day_manifests(day):
    return [
        make_manifest(feed.name, march(day, hour))
        for feed in (EVENTS, LABELS)
        for hour in range(24)
    ]


def test_deduplication_prefers_latest_timestamp_then_lowest_name(spark):
    expected_flags = {
        "standard_feed-1-2024030105-20240301070000.json": "Y",
        "standard_feed-9-2024030105-20240301080000.json": "Y",
        "standard_feed-10-2024030105-20240301080000.json": "N",
        "auction_kv_labels_feed-1-2024030105-20240301060000.json": "N",
        "standard_feed-1-2024023005-20240301070000.json": None,
        "standard_feed-1-2024030124-20240301070000.json": None,
        "standard_feed-1-2024030105-20240309070000.json.tmp": None,
    }
    ledger_df = manifests.manifest_ledger(
        parse_manifest_files(
            spark, [(f"manifests/{name}", march(1), "") for name in expected_flags]
        )
    )
    assert row_multiset(
        ledger_df, "manifest_name", "duplicate_manifest_ind"
    ) == row_multiset(expected_flags.items())


@pytest.mark.parametrize(
    ("body", "paths"),
    [
        (
            '{"path": "/a", "files": [{"name": "x"}, {"name": "x"}, {}, "y", null, {"name": "z"}]}',
            ["a/x", "a/z"],
        ),
        ('{"path": "/a", "files": [{"name": "x"}]', [None]),
        ('[{"path": "/a", "files": [{"name": "x"}]}]', [None]),
        ('{"path": "/a", "files": [{"name": "x"}]}, {}', [None]),
        ('{"path": "/a", "files": {"name": "x"}}', [None]),
        ('{"files": [{"name": "x"}]}', [None]),
        ('{"path": "/a", "files": [{"name": "x"}]}, "hour": 1', [None]),
        ('{"path": "/a", "files": [{"name": "x"}]}}]garbage', [None]),
        ('{"path": "/a", "files": [{"name": "x"}]}, "seal"]', [None]),
        ("{'path': '/a', 'files': [{'name': 'x'}]}", [None]),
        ("", [None]),
        (
            '{"hour": 1, "hour": 2, "path": "/a", "files": [{"name": "[x", "size": 1, "size": 2}]}\n',
            ["a/[x"],
        ),
        ('{"path": "/a", "files": [{"name": null}, {"name": "\\u00e9\\""}]}', ['a/é"']),
    ],
)
def test_extracts_file_paths_only_from_valid_json_object(spark, body, paths):
    paths_df = manifests.explode_file_paths(make_df(spark, "content string", [(body,)]))
    assert row_multiset(paths_df) == row_multiset((path,) for path in paths)


def test_classifies_days_as_complete_short_or_open(spark):
    files = [
        *make_full_day_manifests(1),
        make_manifest(EVENTS.name, march(1), version=2),
        *make_full_day_manifests(2)[1:-1],
        *make_full_day_manifests(4),
    ]
    assert row_multiset(
        manifests.with_completeness_status(
            manifests.summarize_delivered_hours(parse_manifest_files(spark, files))
        )
    ) == row_multiset(
        [
            (date(2024, 3, 1), 48, 1, "", "complete", 2),
            (
                date(2024, 3, 2),
                46,
                0,
                "auction_kv_labels_feed:23,standard_feed:00",
                "short",
                1,
            ),
            (date(2024, 3, 4), 48, 0, "", "open", None),
        ]
    )


def simulate_daily_runs(arrivals):
    """Simulate the daily runs sequentially. Each arrival is a (feed, hour, arrival timestamp) tuple."""
    unprocessed, loaded_days = list(arrivals), set()
    for run_ts in (march(day, 13) for day in range(1, 15)):
        pending = [arrival for arrival in unprocessed if arrival[2] < run_ts]
        for load_order, day in enumerate(
            sorted({hour.date() for _, hour, _ in pending}, reverse=True)[1:], start=1
        ):
            batch = [arrival for arrival in pending if arrival[1].date() == day]
            unprocessed = [arrival for arrival in unprocessed if arrival not in batch]
            feed_hour_count = len({arrival[:2] for arrival in batch})
            status = (
                "complete"
                if feed_hour_count == 48
                else "restatement" if day in loaded_days else "short"
            )
            loaded_days.add(day)
            yield run_ts.date(), day, load_order, feed_hour_count, status, (
                "Y" if status == "restatement" else "N"
            )


def test_catch_up_matches_sequential_daily_runs(spark, warehouse):
    rng = Random(3)
    arrivals = [
        (feed.name, march(2, hour), march(day))
        for feed in (EVENTS, LABELS)
        for hour in range(24)
        for day in (3, 9)
    ]
    for _ in range(40):
        hour = march(rng.choice([1, 3, 4, 7, 8, 12]), rng.randrange(24))
        arrivals.append(
            (
                EVENTS.name,
                hour,
                hour.replace(hour=13) + timedelta(rng.choice([0, 0.4, 1, 3, 20])),
            )
        )
    files = [
        make_manifest(feed, hour, version=n, arrived=arrival_ts)
        for n, (feed, hour, arrival_ts) in enumerate(arrivals)
    ]
    store = FactStore(spark, warehouse)
    expected = list(simulate_daily_runs(arrivals))

    loads_df = catch_up_day_control(
        make_df(spark, "landing_files", files),
        store,
        date(2024, 3, 1),
        date(2024, 3, 14),
    )

    assert row_multiset(loads_df) == row_multiset(expected)
    latest_flags = {load[1]: load[5] for load in expected}
    assert row_multiset(
        store.day_control.read(), "transaction_dt", "historical_file_flag"
    ) == row_multiset(latest_flags.items())
    assert store.findings.read().count() == 14 - len({load[0] for load in expected})
