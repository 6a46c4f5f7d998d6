from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

import pytest

from feedworks.operators import shopping
from feedworks.plans.priming import onboard_shopping
from feedworks.plans.shopping_feed import ShoppingStore, in_period, publish_days
from tests.support import (
    row_multiset,
    data_files,
    make_df,
    make_lookup,
    march,
    stopped_before,
)

ONE, TWO, TODAY = (date(2024, 3, day) for day in (1, 2, 4))
LOOKUP_FILES = [
    make_lookup(
        "carrier_config",
        "Q1,true,2024-01-01,2024-03-01,,true,true,",
        "Q2,,2024-01-01,2030-01-01,,true,false,",
        "Q3,,2024-03-02,2024-03-02,,,true,",
    ),
    make_lookup(
        "carrier_markets", "Q1,AAA,BBB", "Q2,AAA,BBB", "Q2,AAA,BBB", "Q3,BBB,AAA"
    ),
    make_lookup("excluded_agencies", "EXCL"),
]


def lookups(spark, files=LOOKUP_FILES):
    return shopping.ShoppingLookups.from_landing(make_df(spark, "landing_files", files))


@pytest.fixture
def requests(spark):
    rows = [
        (1, 1, "AB12", None),
        (1, 1, "AB12", None),
        (2, 1, None, True),
        (3, 1, "EXCL", False),
        (4, 2, "AB12", False),
        (5, 3, "AB12", False),
    ]
    return make_df(
        spark,
        "shop_requests",
        [
            (request_id, march(day), agency, "AAA", "BBB", is_robotic, None)
            for request_id, day, agency, is_robotic in rows
        ],
    )


@pytest.fixture
def responses(spark):
    rows = [
        (1, 1, "Q1", 150),
        (1, 1, "Q1", 150),
        (1, 1, "Q2", 100),
        (1, 1, "Q3", 100),
        (1, 1, "Q4", 0),
        (1, 2, "Q1", 5),
        (3, 1, "Q1", 9),
    ]
    return make_df(
        spark,
        "shop_responses",
        [
            (request_id, march(day, 23), carrier, Decimal(fare), None)
            for request_id, day, carrier, fare in rows
        ],
    )


def test_tied_carriers_share_a_rank(responses):
    fare_index_df = shopping.with_fare_index(
        shopping.aggregate_carrier_fares(responses)
    ).filter(f"request_id = 1 AND shop_dt = '{ONE}'")
    assert row_multiset(
        fare_index_df, "carrier_cd", "offers", "fare_index", "fare_rank"
    ) == row_multiset([("Q1", 2, 1.5, 3), ("Q2", 1, 1.0, 1), ("Q3", 1, 1.0, 1)])


def test_robotic_requests_are_counted_only_for_opted_in_carriers(spark, requests):
    feed_df = shopping.build_request_feed(requests, lookups(spark)).filter(
        f"shop_dt = '{ONE}'"
    )
    assert row_multiset(
        feed_df, "carrier_cd", "requests", "robotic_requests", "agencies"
    ) == row_multiset([("Q1", 2, 1, 1), ("Q2", 1, 0, 1)])


@pytest.mark.parametrize("further_sets", [0, 61, 100])
def test_fare_categorization_is_independent_of_category_set_count(spark, further_sets):
    seat_sets = [f"S{i:03d}" for i in range(further_sets)]
    files = [
        make_lookup("group_prefixes", "BG,CHECKED_BAG", "SE,SEAT"),
        make_lookup("subgroup_prefixes", "ST,STANDARD"),
        make_lookup(
            "fare_categories",
            "CHECKED_BAG_STANDARD,bags",
            "CHECKED_BAG_STANDARD,COMFORT",
            *(f"SEAT_STANDARD,{name}" for name in seat_sets),
        ),
    ]
    codes_by_carrier = {
        "Q1": ["BGST01", "BGST01", "BGST02", "bgst01", None],
        "Q2": None,
        "Q3": ["SEST01"],
    }
    offers_df = make_df(
        spark,
        "shop_responses",
        [
            (1, march(1), carrier, Decimal(1), codes)
            for carrier, codes in codes_by_carrier.items()
        ],
    )
    assert row_multiset(
        shopping.aggregate_branded_fares(offers_df, lookups(spark, files)).drop(
            "request_id", "shop_dt"
        )
    ) == row_multiset(
        [
            ("Q1", 3, 1, "COMFORT,bags"),
            ("Q2", 0, 0, ""),
            ("Q3", 1, int(not seat_sets), ",".join(seat_sets)),
        ]
    )


def read_carriers_by_extract(store):
    """Return the carrier code of every data row, grouped by extract file name."""
    carriers_by_extract = {}
    for file in data_files(store.outbox):
        reader = csv.DictReader(file.read_text().splitlines())
        assert "carrier_cd" in reader.fieldnames
        carriers_by_extract.setdefault(
            file.parent.name.removeprefix("file_name="), []
        ).extend(row["carrier_cd"] for row in reader)
    return carriers_by_extract


def test_ready_days_are_published_once_and_overwritten_on_redo(
    spark, requests, responses, warehouse
):
    store = ShoppingStore(spark, warehouse)

    def publish(offers_df=responses, **options):
        return publish_days(
            requests, offers_df, lookups(spark), store, TODAY, **options
        )

    with stopped_before("finished_days"):
        publish(last=ONE)
    assert [publish(last=ONE), publish(), publish()] == [[ONE], [TWO], []]
    expected = {
        "shop_request_PROD_v1_2024-03-01_Q1.csv": ["Q1"],
        "shop_request_PROD_v1_2024-03-01_Q2.csv": ["Q2"],
        "shop_request_PROD_v1_2024-03-02_Q2.csv": ["Q2"],
        "shop_response_PROD_v1_2024-03-01_Q1.csv": ["Q1"],
        "shop_response_PROD_v1_2024-03-02_Q3.csv": [],
    }
    assert read_carriers_by_extract(store) == expected
    assert row_multiset(
        store.extract_log.read(), "file_name", "row_count"
    ) == row_multiset((name, len(rows)) for name, rows in expected.items())
    assert row_multiset(
        store.findings.read().filter("check_name = 'day_not_ready'"), "subject"
    ) == row_multiset([("2024-03-03",)])

    assert publish(responses.filter("fare = 0"), last=ONE, redo=True) == [ONE]
    assert read_carriers_by_extract(store) == expected | {
        "shop_response_PROD_v1_2024-03-01_Q1.csv": []
    }
    assert (
        store.feeds["response"].read().count(),
        store.extract_log.read().count(),
    ) == (0, 5)


def test_republishing_day_deletes_extracts_of_removed_carriers(
    spark, requests, responses, warehouse
):
    store = ShoppingStore(spark, warehouse)
    publish_days(requests, responses, lookups(spark), store, TODAY)
    q2_only_files = [
        make_lookup("carrier_config", "Q2,,2024-01-01,2030-01-01,,true,false,"),
        *LOOKUP_FILES[1:],
    ]
    publish_days(
        requests,
        responses,
        lookups(spark, q2_only_files),
        store,
        TODAY,
        last=ONE,
        redo=True,
    )
    assert sorted(name[-9:] for name in read_carriers_by_extract(store)) == [
        "01_Q2.csv",
        "02_Q2.csv",
        "02_Q3.csv",
    ]
    assert set(row_multiset(store.extract_log.read(), "file_name")) == set(
        zip(read_carriers_by_extract(store))
    )


def test_finished_days_are_excluded_by_predicate_pushdown(requests, scratch, capsys):
    pending_df = scratch.keep(requests).filter(
        in_period(date.min, date.max, without=[ONE, date(2024, 3, 3)])
    )
    assert row_multiset(pending_df, "request_id") == row_multiset([(4,)])
    pending_df.explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert "LessThanOrEqual(shop_dttm,2024-02-29T23:59:59.999999)" in pushed_filters
    assert "GreaterThanOrEqual(shop_dttm,2024-03-04T00:00)" in pushed_filters


def test_no_days_are_published_without_carrier_config(
    spark, requests, responses, warehouse
):
    store = ShoppingStore(spark, warehouse)
    assert (
        publish_days(
            requests, responses, lookups(spark, LOOKUP_FILES[1:]), store, TODAY
        )
        == []
    )
    assert row_multiset(
        store.findings.read().filter("severity = 'error'"), "subject"
    ) == row_multiset([("carrier_config",)])


def test_onboarding_overwrites_tables_and_registers_views(spark, warehouse):
    onboard_shopping(
        make_df(
            spark,
            "landing_files",
            [*LOOKUP_FILES, make_lookup("country_regions", "XA,NOR,Old")],
        ),
        warehouse,
    )
    tables = onboard_shopping(
        make_df(
            spark,
            "landing_files",
            [make_lookup("country_regions", "1,2.5,New", "short")],
        ),
        warehouse,
    )
    assert list(tables) == ["country_regions"]
    assert row_multiset(spark.table("shopping_country_regions")) == row_multiset(
        [(1, 2.5, "New")]
    )
    assert spark.table("shopping_carrier_config").isEmpty()
