from __future__ import annotations

from datetime import date

from feedworks.operators import listing_periods
from tests.support import row_multiset, make_df, march

DAYS = [date(2024, 3, day) for day in range(1, 32)]


def test_month_of_daily_lists_has_one_row_per_effective_rule(spark):
    master_rows = [
        ("AAAA", day, 1, "alpha", None, "XA", "NOR", None)
        for day in DAYS
        if day != DAYS[19]
    ]
    actions = [
        (1, "X1", "A"),
        (2, "X1", "D"),
        (3, "X1", "A"),
        (4, "X1", "A"),
        (5, "X2", "A"),
    ]
    rules = [
        (file_id, 1, 1, "NOR", "**", "**", "AIR", vendor, action, "f", march(1))
        for file_id, vendor, action in actions
    ]
    load_dates_df = make_df(
        spark,
        "file_id bigint, load_dt date",
        [(2, DAYS[4]), (3, DAYS[9]), (4, DAYS[11]), (5, DAYS[30])],
    )
    daily_lists_df = listing_periods.build_daily_lists(
        make_df(spark, "optin_rules", rules),
        load_dates_df,
        make_df(spark, "agency_master", master_rows),
        DAYS,
    )
    assert row_multiset(daily_lists_df, "file_id") == row_multiset(zip([1, 3, 4, 5]))

    over_limit_df = listing_periods.find_daily_over_limit(daily_lists_df, DAYS, 1)
    assert row_multiset(over_limit_df) == row_multiset([(1, "AAAA", DAYS[30], 2)])

    prior_start_date = date(2024, 2, 1)
    open_periods = [
        (1, "AAAA", "AIR", vendor, prior_start_date, None, 0, 1, None)
        for vendor in ("X0", "X1")
    ]
    flagged_df = daily_lists_df.join(
        listing_periods.compute_blocked_days(over_limit_df, DAYS), "customer_id", "left"
    )
    periods_df = listing_periods.extend_periods(
        make_df(spark, listing_periods.PERIOD_SCHEMA, open_periods), flagged_df, DAYS
    )
    assert row_multiset(
        periods_df, "vendor_cd", "from_dt", "to_dt", "file_id", "first_sent_dt"
    ) == row_multiset(
        [
            ("X0", prior_start_date, DAYS[0], 0, None),
            ("X1", prior_start_date, DAYS[4], 0, DAYS[0]),
            ("X1", DAYS[9], DAYS[19], 3, DAYS[9]),
            ("X1", DAYS[20], None, 4, DAYS[20]),
            ("X2", DAYS[30], None, 5, None),
        ]
    )
