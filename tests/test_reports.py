"""Test report queries on a small dataset against manually computed column types and rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from feedworks.queries import deliveries, dimensions, events, insights, optin, shopping
from feedworks.sources.feeds import EVENTS, LABELS
from tests.support import (
    OPEN_END_TS,
    row_multiset,
    make_event,
    label,
    make_manifest,
    march,
    snapshot,
    snapshot_name,
    text,
    write_tables,
)

D1, D2, D3, D5, D8, D9 = (date(2024, 3, day) for day in (1, 2, 3, 5, 8, 9))
T15, T16, T17 = (f"2024-03-{day} 04:00:00" for day in (15, 16, 17))

# Days 1, 2 and 8 are due for loading; day 9 is the latest. Day 1 events are redelivered on day 5.
MANIFESTS = {
    "old": (
        make_manifest(EVENTS.name, march(1), ["old"], arrived=march(2, 23)),
        "superseded",
    ),
    "e1": (
        make_manifest(EVENTS.name, march(1), ["e1"], version=2, arrived=march(5)),
        "due",
    ),
    "l1": (make_manifest(LABELS.name, march(1), ["l1"], arrived=march(3)), "due"),
    **{
        f"e{day}": (make_manifest(EVENTS.name, march(day), [f"e{day}"]), "due")
        for day in (2, 8)
    },
    **{
        f"l{day}": (make_manifest(LABELS.name, march(day), [f"l{day}"]), "due")
        for day in (2, 8)
    },
    "e9": (make_manifest(EVENTS.name, march(9), ["e9"]), "waiting"),
}
ROW_COUNTS_BY_FILE = {"old": 1, "e1": 6, "l1": 4, "e2": 4, "e8": 1, "e9": 1}
TABLES = {
    "landing_files": [
        *(manifest for manifest, _ in MANIFESTS.values()),
        *((f"feeds/{name}", march(1), "") for name in [*MANIFESTS, "stray"]),
        ("manifests/notes.txt", march(9), ""),
    ],
    "placements": [
        (1, "s", "p", "t"),
        (2, "s", "p", "t"),
        (2, "s", "p", "t"),
        (None, "s", "p", "t"),
    ],
    "ad_events": [
        make_event(1, march(1), "feeds/old"),
        make_event(1, march(1), "feeds/e1"),
        *[make_event(1, march(1, 0, 0, 30), "feeds/e1", is_imp=0, is_click=1)] * 2,
        make_event(2, march(1, 23, 59, 50), "feeds/e1", tag_id=2),
        make_event(3, march(1), "feeds/e1", tag_id=7),
        make_event(4, march(1), "feeds/e1", site_id=None),
        make_event(5, march(1), "feeds/e2"),
        make_event(2, march(2), "feeds/e2", is_imp=0, is_click=1),
        make_event(6, march(2), "feeds/e2", is_imp=0, is_click=1),
        make_event(7, march(2), "feeds/e2", tag_id=7, is_imp=None),
        make_event(8, march(8), "feeds/e8", is_click=1),
        make_event(9, march(9), "feeds/e9"),
    ],
    "auction_labels": [
        *(
            label(1, march(1), *key_value, "feeds/l1")
            for key_value in [
                ("pcc", "ab12"),
                ("ecy", "aaa"),
                ("aac", "BBB"),
                ("hst", None),
            ]
        ),
        *[label(1, march(1), "pcc", "Zz99")] * 299,
    ],
    "agency_master": [
        ("AB12", D1, 1, "c", "First", "XA", "NOR", None),
        ("AB12", D3, 1, "c", "Moved", "XB", "NOR", None),
        ("AB12", date(2024, 3, 14), 1, "c", "Renamed", "XB", "NOR", None),
    ],
    "optin_rules": [
        (
            1,
            line_id,
            1,
            "NOR",
            country,
            "**",
            "AIR",
            f"X{line_id}",
            action,
            "f.csv",
            march(1),
        )
        for line_id, country, action in [(1, "**", "A"), (2, "XA", "A"), (3, "xb", "d")]
    ],
    "shop_requests": [
        *[(1, march(1), "AB12", "AAA", "BBB", None, None)] * 2,
        (2, march(1), "AB12", "AAA", "BBB", False, None),
        (3, march(1), "CD34", "AAA", "BBB", True, None),
        (4, march(2), None, "bbb", "aaa", False, None),
    ],
    "shop_responses": [
        (request_id, march(day), carrier, Decimal(fare), None)
        for request_id, day, carrier, fare in [
            (1, 1, "Q1", 100),
            (1, 1, "Q2", 150),
            (2, 1, "Q2", 80),
            (3, 1, "Q1", 1),
            (2, 2, "Q1", 5),
            (9, 2, "Q1", 0),
        ]
    ],
    "staged_files": [
        (
            "S",
            "campaign.txt",
            1,
            "history",
            text("h", f"1^C^n^IO^{T16}^{OPEN_END_TS}", f"1^C^n^IO^{T17}^{T17}"),
        ),
        (
            "S",
            "creative.txt",
            2,
            "history",
            text(
                "h",
                *(
                    f"{key}^^^^n^^{start}^{OPEN_END_TS}"
                    for key, start in [("1^C", T15), ("2^C", T17), ("3^", T15)]
                ),
            ),
        ),
        *(
            (snapshot_name("S", day), member, 1, "snapshot", content)
            for day, lines in {
                15: {"AllCategories": ["CAT,n,,"]},
                16: {},
                17: {"AllCategories": ["CAT,n,,"], "InsertionOrder": ["IO,n,ADV,r"]},
            }.items()
            for member, content in snapshot(
                Campaign=["1,C,n,IO", "2,D,n,"], Advertiser=["ADV,n,CAT"], **lines
            ).items()
        ),
    ],
}


def manifest_name(file_name):
    return MANIFESTS[file_name][0][0].removeprefix("manifests/")


EXPECTED_REPORTS = {
    deliveries.late_manifests: (
        "string date date int boolean string",
        [
            (manifest_name("e1"), D1, D5, 4, True, "N"),
            (manifest_name("l1"), D1, D3, 2, False, "N"),
        ],
    ),
    deliveries.file_disposition: (
        "string string bigint",
        [
            *(
                (manifest[0], disposition, 0)
                for manifest, disposition in MANIFESTS.values()
            ),
            *(
                (f"feeds/{name}", disposition, ROW_COUNTS_BY_FILE.get(name, 0))
                for name, (_, disposition) in MANIFESTS.items()
            ),
            ("feeds/stray", "unlisted", 0),
            ("manifests/notes.txt", "bad_name", 0),
        ],
    ),
    events.unknown_placements: ("bigint bigint bigint date date", [(7, 2, 1, D1, D2)]),
    events.impression_gap_breakdown: (
        "date" + " bigint" * 8,
        [
            (D1, 6, 1, 1, 1, 1, 2, 3, 1),
            (D2, *[0] * 8),
            (D8, 1, 0, 0, 0, 0, 1, 1, 0),
            (D9, 1, 1, *[0] * 6),
        ],
    ),
    dimensions.creative_effective_alignment: (
        "string string string string string boolean",
        [
            ("S", "1|^C|^|^|^", T15, T16, T16, True),
            ("S", "2|^C|^|^|^", T17, T16, T17, False),
            ("S", "3|^|^|^|^", T15, None, T15, False),
        ],
    ),
    dimensions.dimension_orphan_periods: (
        " string" * 8,
        [
            ("S", "campaign", "1", T15, "insertion_order", "IO", T15, T17),
            ("S", "advertiser", "ADV", T15, "categories", "CAT", T16, T17),
        ],
    ),
    optin.membership_delta: (
        "date bigint bigint string string bigint string string string string",
        [
            (D3, 1, 2, "AB12", "delete", 1, "country", "AIR", "X2", "A"),
            (D3, 1, 3, "AB12", "add", 1, "country", "AIR", "X3", "D"),
        ],
    ),
    shopping.shopping_match_audit: (
        "date" + " bigint" * 6,
        [(D1, 3, 0, 4, 4, 0, 0), (D2, 1, 1, 2, 0, 1, 1)],
    ),
    shopping.market_carrier_position: (
        "date string string string bigint bigint double double decimal(18,2)",
        [
            (D1, "AAA", "BBB", "Q1", 1, 1, 0.5, 1.0, 100),
            (D1, "AAA", "BBB", "Q2", 2, 1, 1.0, 1.25, 80),
        ],
    ),
    insights.campaign_delivery_trend: (
        "date bigint bigint bigint double bigint bigint bigint",
        [
            (D1, 1, 3, 2, 2 / 3, 0, 0, 3),
            (D2, 1, 0, 2, None, 3, 0, 3),
            (D8, 1, 1, 1, 1.0, 0, 3, 4),
        ],
    ),
    insights.agency_activity: (
        "string string string" + " bigint" * 5,
        [("AB12", "Renamed", "XB", 1, 2, 2, 0, 1), ("CD34", None, None, 0, 0, 1, 1, 0)],
    ),
    insights.route_demand_and_ads: (
        "date string string bigint bigint bigint double",
        [(D1, "AAA", "BBB", 2, 1, 2, 0.5), (D2, "BBB", "AAA", 1, 0, 0, 0.0)],
    ),
    insights.frequent_label_values: (
        "string string bigint bigint",
        [("pcc", "ZZ99", 299, 300), ("ecy", "AAA", 1, 1), ("aac", "BBB", 1, 1)],
    ),
    insights.click_attribution: (
        "date" + " bigint" * 6 + " double",
        [
            (D1, 1, 2, 1, 1, 0, 0, 30.0),
            (D2, 1, 2, 1, 0, 1, 1, 10.0),
            (D8, 1, 1, 1, 0, 0, 0, 0.0),
        ],
    ),
    insights.advertiser_delivery_rollup: (
        " string" * 5 + " bigint" * 4 + " double",
        [
            (
                level,
                *["S", "CAT", "ADV", "IO"][:depth],
                *[None] * (4 - depth),
                4,
                5,
                1,
                1,
                1.25,
            )
            for depth, level in enumerate(
                ["total", "source", "category", "advertiser", "order"]
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("story"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED_REPORTS, ids=lambda query: query.__name__)
def test_report_returns_expected_types_and_rows(spark, folder, query):
    result_df, (expected_types, expected_rows) = (
        query(spark, folder),
        EXPECTED_REPORTS[query],
    )
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert row_multiset(result_df) == row_multiset(expected_rows)
