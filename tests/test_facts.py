from __future__ import annotations

from datetime import date

import pytest

from feedworks.operators import audit, facts, quality
from feedworks.operators.joins import HOT_ROWS
from tests.support import row_multiset, configured, make_event, make_df, label, march

PLACEMENTS = [
    (1, "site", "home", "top"),
    (2, "site", "cart", "top"),
    (3, "site", None, "top"),
]


def daily_fact(spark, events, labels=(), **options):
    return facts.daily_fact(
        make_df(spark, "ad_events", events),
        make_df(spark, "auction_labels", labels),
        make_df(spark, "placements", PLACEMENTS),
        make_df(
            spark,
            "page_cd string, action_cd string",
            [("HOME", "A"), ("HOME", "B"), ("cart", "C")],
        ),
        **options,
    )


@pytest.mark.parametrize(
    ("same_day", "expected"), [(False, [("A", 1), ("B", 1)]), (True, [("A", 1)])]
)
def test_label_join_fans_out_across_dates_unless_same_day_is_set(
    spark, same_day, expected
):
    labels = [label(1, march(1), "pcc", "a"), label(1, march(2), "pcc", "b")]
    assert row_multiset(
        daily_fact(spark, [make_event(1, march(1))], labels, same_day=same_day),
        "pcc",
        "impressions",
    ) == row_multiset(expected)


def test_salted_join_matches_each_label_row_once_for_skewed_auction(spark):
    events = [
        make_event(1, march(1), creative_id=creative_id)
        for creative_id in range(HOT_ROWS + 1)
    ] + [make_event(2, march(1))]
    labels = [label(1, march(1), "pcc", "a"), label(1, march(2), "pcc", "b")]
    assert row_multiset(daily_fact(spark, events, labels), "pcc") == {
        ("A",): HOT_ROWS + 1,
        ("B",): HOT_ROWS + 1,
        (None,): 1,
    }


def test_pivot_selects_max_string_before_parsing_travel_date(spark):
    values = [
        ("pcc", "AB12"),
        ("pcc", "ZZ99"),
        ("PCC", "zz"),
        ("pdt", "20240401"),
        ("pdt", "20249999"),
        ("ecy", ""),
    ]
    pivoted = facts.pivot_labels(
        make_df(spark, "auction_labels", [label(1, march(1), *pair) for pair in values])
    )
    assert row_multiset(pivoted) == row_multiset(
        [(1, date(2024, 3, 1), None, "ZZ99", None, "", None)]
    )


def test_maps_pages_to_actions_and_drops_invalid_events(spark):
    events = [make_event(tag, march(1), tag_id=tag) for tag in (1, 2, 3, 4)] + [
        make_event(5, march(1), site_id=None)
    ]
    assert row_multiset(
        daily_fact(spark, events), "page_cd", "action_cd", "impressions"
    ) == row_multiset([("HOME", "B", 1), ("CART", "OTH", 1), (None, None, 1)])


def test_codes_differing_in_case_are_not_merged_and_count_as_duplicates(spark):
    labels = [label(1, march(1), "pcc", "ab12"), label(2, march(1), "pcc", "AB12")]
    fact = daily_fact(
        spark, [make_event(auction_id, march(1)) for auction_id in (1, 2, 3)], labels
    )
    assert row_multiset(fact, "pcc") == row_multiset([("AB12",), ("AB12",), (None,)])
    duplicate_counts = quality.count_duplicate_keys(fact, facts.FACT_GRAIN)
    assert row_multiset(
        duplicate_counts, "fact_rows", "duplicate_groups", "duplicate_rows"
    ) == row_multiset([(3, 1, 2)])


def test_reconciliation_uses_latest_load_and_calendar_days(spark):
    schema = "load_id bigint, transaction_dt date, outside_impression_count bigint, target_impression_count bigint"
    audit_log = make_df(
        spark,
        schema,
        [
            (1, date(2024, 3, 7), 50, 40),
            (2, date(2024, 3, 7), 50, 50),
            (2, date(2024, 3, 8), 100, 98),
        ],
    )
    report = audit.reconciliation(audit_log)
    assert row_multiset(
        report.filter("report_dt = '2024-03-08'"),
        "days_back",
        "difference",
        "has_audit",
        "status",
    ) == row_multiset(
        [(0, 2, True, "WARNING"), (1, 0, True, "WARNING"), (7, 0, False, "WARNING")]
    )
    assert row_multiset(
        report.filter("report_dt = '2024-03-07'"), "status"
    ) == row_multiset([("SUCCESS",)] * 3)


def test_detects_invalid_travel_dates_without_casting(spark, capsys):
    def try_make_date(parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    years = [*range(0, 10_000, 100), *range(1901, 2000), 1, 4, 9999]
    candidates = [
        (year, month, day)
        for year in (0, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    candidates += [(year, 2, day) for year in years for day in (28, 29, 30)]
    dates = {
        "{:04d}{:02d}{:02d}".format(*parts): try_make_date(parts)
        for parts in candidates
    }
    dates |= dict.fromkeys(["", "2024031", "202403011", "20240301\n", "2024-03-01"])
    labels = make_df(
        spark,
        "auction_labels",
        [
            label(auction_id, march(1), "pdt", text)
            for auction_id, text in enumerate(dates)
        ],
    )
    invalid_labels = quality.find_invalid_labels(labels)
    assert row_multiset(invalid_labels, "value", "fault") == row_multiset(
        (text, "bad_travel_date") for text in dates if not dates[text]
    )
    assert row_multiset(
        facts.pivot_labels(labels), "auction_id_64", "segment_start_dt"
    ) == row_multiset(enumerate(dates.values()))
    invalid_labels.explain("extended")
    assert "try_cast" not in capsys.readouterr().out


def test_events_without_skew_are_shuffled_once(spark, capsys):
    events = make_df(
        spark,
        "ad_events",
        [make_event(1, march(1)), make_event(1, march(1)), make_event(2, march(1))],
    )
    labels = make_df(spark, "auction_labels", [label(1, march(1), "pcc", "a")])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched = facts.enrich_auctions(
            events, labels, make_df(spark, "placements", PLACEMENTS)
        )
        enriched.explain()
        assert row_multiset(
            enriched, "auction_id_64", "pcc", "impressions"
        ) == row_multiset([(1, "a", 2), (2, None, 1)])
    # Two of the three shuffles are on the labels side.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(auction_id_64") == 3


@pytest.mark.parametrize(
    ("copies", "expected"), [(1, (2, 8, 0, 0)), (3, (4, 18, 1, 3))]
)
def test_full_keys_are_shuffled_only_for_duplicate_hashes(
    spark, capsys, copies, expected
):
    day = date(2024, 3, 1)
    key_columns = ["transaction_dt", "pcc", "host_cd"]
    rows = [(day, None, "a", 3)] + [(day, "a", None, 5)] * copies
    fact = make_df(
        spark,
        "transaction_dt date, pcc string, host_cd string, impressions bigint",
        rows,
    )
    duplicate_counts = quality.count_duplicate_keys(
        fact, key_columns, hashes_first=True
    )
    duplicate_counts.explain()
    assert ("host_cd" in capsys.readouterr().out) == (copies > 1)
    assert (
        row_multiset(duplicate_counts)
        == row_multiset(quality.count_duplicate_keys(fact, key_columns))
        == row_multiset([(day, *expected)])
    )
    assert (
        duplicate_counts.dtypes
        == quality.count_duplicate_keys(fact, key_columns).dtypes
    )
