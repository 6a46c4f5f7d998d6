"""Compare the interval operators with brute-force results, using versions clustered around period boundaries."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

from feedworks.operators import intervals
from tests.support import row_multiset, make_event, make_df, march

OFFSETS = [0, 0, 0, 0.5, 1, -1, 150, 299, 300, 301, 43_200, 86_399.5]


def random_timestamp(rng):
    return march(1) + timedelta(
        days=rng.choice([-40, -1, 0, 1, 9]), seconds=rng.choice(OFFSETS)
    )


def versions(rng, count):
    """Generate (key, code, start, end) rows; some intervals are empty, reversed, open-ended or have a null bound."""
    return [
        (
            rng.randint(1, 6),
            rng.choice(["a", "b", None]),
            rng.choice([*(random_timestamp(rng) for _ in range(9)), None]),
            rng.choice(
                [
                    *(random_timestamp(rng) for _ in range(9)),
                    None,
                    datetime(9999, 12, 31),
                ]
            ),
        )
        for _ in range(count)
    ]


def filter_valid_intervals(rows):
    return [row for row in rows if row[2] and row[3] and row[2] < row[3]]


def history(spark, rows, code_column="insertion_order_cd"):
    schema = f"campaign_id bigint, {code_column} string, effective_ts timestamp_ntz, discontinue_ts timestamp_ntz"
    return make_df(spark, schema, rows)


def test_events_are_attributed_to_latest_version_valid_at_event_time(spark):
    rng = Random(5)
    rows = versions(rng, 120)
    event_keys = [
        (rng.randint(1, 7), random_timestamp(rng).replace(microsecond=0))
        for _ in range(1500)
    ]
    expected = Counter()
    for campaign_id, event_ts in event_keys:
        active_versions = [
            (start, code or "")
            for key, code, start, end in filter_valid_intervals(rows)
            if key == campaign_id and start <= event_ts < end
        ]
        expected[
            event_ts.date(),
            campaign_id,
            bool(active_versions),
            max(active_versions, default=(None, ""))[1] or None,
        ] += 1

    events = make_df(
        spark,
        "ad_events",
        [
            make_event(1, event_ts, line_item_id=campaign_id)
            for campaign_id, event_ts in event_keys
        ],
    )
    delivery_by_order = intervals.aggregate_delivery_by_order(
        intervals.aggregate_delivery_by_second(events), history(spark, rows)
    )
    assert row_multiset(delivery_by_order.drop("clicks")) == row_multiset(
        (*group, count) for group, count in expected.items()
    )


def test_overlap_join_returns_each_pair_once(spark):
    left = versions(Random(6), 120)
    right = versions(Random(7), 120)
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in set(filter_valid_intervals(left))
        for b in set(filter_valid_intervals(right))
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    pairs = intervals.overlap_join(
        history(spark, left, "a"), history(spark, right, "b"), "campaign_id"
    )
    assert row_multiset(
        pairs, "campaign_id", "a", "b", "valid_from", "valid_to"
    ) == row_multiset(expected)


def test_overlaps_and_gaps_are_counted_across_days(spark):
    rows, expected = versions(Random(8), 90), []
    for key in range(1, 7):
        key_intervals = sorted(
            row[2:] for row in filter_valid_intervals(rows) if row[0] == key
        )
        boundaries = [
            (start, max(end for _, end in key_intervals[:index]))
            for index, (start, _) in enumerate(key_intervals)
            if index
        ]
        expected.append(
            (
                key,
                sum(start < prior_end for start, prior_end in boundaries),
                sum(start > prior_end for start, prior_end in boundaries),
            )
        )
    violations = intervals.find_integrity_violations(
        history(spark, rows), ["campaign_id"]
    )
    assert row_multiset(
        violations, "campaign_id", "overlap_count", "gap_count"
    ) == row_multiset(expected)
