"""Compare sketches with exact results, and models with a smoothed-rate baseline on held-out days."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedworks.operators import models
from feedworks.operators.insights import compute_fare_quantiles
from feedworks.queries import insights
from feedworks.queries.definitions import sql_definition
from feedworks.sources.tables import read_table
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import row_multiset, make_df, march, connect_duckdb, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(3).tables()
    )


def test_approx_reach_is_close_to_exact_count(spark, folder):
    exact = connect_duckdb(folder).execute(f"""WITH shown AS (
                SELECT line_item_id, event_dt, e.auction_id_64, upper(pcc) AS agency
                FROM ({sql_definition("dated_events")}) e
                LEFT JOIN ({sql_definition("pivot_labels")}) l
                    ON l.auction_id_64 = e.auction_id_64 AND label_dt = event_dt
                WHERE is_imp = 1)
            SELECT d.line_item_id, d.event_dt, count(DISTINCT auction_id_64), count(DISTINCT agency)
            FROM (SELECT DISTINCT line_item_id, event_dt FROM shown) d
            JOIN shown s ON s.line_item_id = d.line_item_id AND s.event_dt BETWEEN d.event_dt - 6 AND d.event_dt
            GROUP BY ALL""")
    estimates = insights.campaign_reach_approx(spark, folder).collect()
    for estimated, expected in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.04, abs=1)


def test_quantiles_are_observed_fares_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(
        """SELECT origin, destination, carrier_cd, list(fare ORDER BY fare)
           FROM shop_responses
           JOIN (SELECT DISTINCT request_id, origin, destination FROM shop_requests) USING (request_id)
           WHERE fare > 0 AND origin || destination || carrier_cd IS NOT NULL
           GROUP BY ALL"""
    )
    estimates = insights.market_fare_quantiles(spark, folder).collect()
    for estimated, (*group, fares) in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert list(estimated[:4]) == [*group, len(fares)]
        for fare, quantile in zip(estimated[4:], (0.1, 0.5, 0.9), strict=True):
            min_rank = math.floor((quantile - 0.01) * len(fares))
            max_rank = math.ceil((quantile + 0.01) * len(fares))
            assert fare in fares[max(min_rank - 1, 0) : max_rank]


def test_quantiles_preserve_fares_beyond_double_precision(spark):
    fares = [
        Decimal("9999999999999999.99") - Decimal(cents) / 100 for cents in range(10)
    ]
    requests = make_df(
        spark,
        "shop_requests",
        [{"request_id": 1, "origin": "AAA", "destination": "BBB"}],
    )
    responses = make_df(
        spark, "shop_responses", [(1, march(1), "Q1", fare, None) for fare in fares * 2]
    )
    assert row_multiset(compute_fare_quantiles(requests, responses)) == row_multiset(
        [("AAA", "BBB", "Q1", 20, fares[9], fares[5], fares[1])]
    )


def test_quantiles_are_ranked_across_fare_ranges(spark):
    fares = sorted(
        Decimal(digit * 10**power) / 100
        for power in range(18)
        for digit in (1, 2, 3, 5, 9)
    )
    requests = make_df(
        spark,
        "shop_requests",
        [{"request_id": 1, "origin": "AAA", "destination": "BBB"}],
    )
    responses = make_df(
        spark, "shop_responses", [(1, march(1), "Q1", fare, None) for fare in fares]
    )
    assert row_multiset(compute_fare_quantiles(requests, responses)) == row_multiset(
        [("AAA", "BBB", "Q1", 90, fares[8], fares[44], fares[80])]
    )


def log_loss(predictions):
    return -sum(math.log(p if label else 1 - p) for label, p in predictions) / len(
        predictions
    )


def baseline_predictions(training, held_out, prior_weight):
    """Predict each category's smoothed positive rate. Examples are (category, label) pairs."""
    counts = Counter(category for category, _ in training)
    positives = Counter(category for category, label in training if label)
    base_rate = positives.total() / counts.total()
    return [
        (
            label,
            (positives[category] + prior_weight * base_rate)
            / (counts[category] + prior_weight),
        )
        for category, label in held_out
    ]


def test_click_model_scores_all_held_out_impressions(spark, folder):
    impressions = (
        connect_duckdb(folder)
        .execute(f"FROM ({sql_definition('auction_totals')}) WHERE impressions > 0")
        .fetchall()
    )
    scored = insights.click_model(spark, folder).collect()
    assert row_multiset(row[:6] for row in scored) == row_multiset(
        (*row[:5], row[6] > 0) for row in impressions if row[1] >= insights.SCORE_FROM
    )
    assert all(0 < row.click_probability < 1 for row in scored)


def test_click_model_beats_per_tag_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    impressions_sql = f"FROM ({sql_definition('auction_totals')}) WHERE impressions > 0"
    training_sql = f"{impressions_sql} AND transaction_dt < '{insights.SCORE_FROM}'"
    training = (
        connect_duckdb(folder)
        .execute(f"SELECT tag_id, clicks > 0 {training_sql}")
        .fetchall()
    )
    scored = insights.click_model(spark, folder).collect()
    baseline = baseline_predictions(
        training, [(row.tag_id, row.clicked) for row in scored], 20
    )
    assert log_loss(
        [(row.clicked, row.click_probability) for row in scored]
    ) < log_loss(baseline)


def test_robotic_model_scores_all_requests_outside_training_set(spark, folder):
    scoring_sql = f"FROM shop_requests WHERE is_robotic IS NULL OR shop_dttm >= '{insights.SCORE_FROM}'"
    scored = insights.robotic_request_model(spark, folder).collect()
    assert row_multiset(row[:2] for row in scored) == row_multiset(
        connect_duckdb(folder)
        .execute(f"SELECT DISTINCT request_id, is_robotic {scoring_sql}")
        .fetchall()
    )
    assert all(0 < row.robotic_probability < 1 for row in scored)


def test_robotic_model_beats_per_agency_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    training_sql = f"FROM shop_requests WHERE is_robotic IS NOT NULL AND shop_dttm < '{insights.SCORE_FROM}'"
    training = (
        connect_duckdb(folder)
        .execute(
            f"SELECT agency_cd, is_robotic FROM (SELECT DISTINCT * {training_sql})"
        )
        .fetchall()
    )
    agency_by_request = dict(
        connect_duckdb(folder)
        .execute("SELECT request_id, agency_cd FROM shop_requests")
        .fetchall()
    )
    scored = insights.robotic_request_model(spark, folder).dropna().collect()
    baseline = baseline_predictions(
        training,
        [(agency_by_request[row.request_id], row.is_robotic) for row in scored],
        5,
    )
    assert log_loss([row[1:] for row in scored]) < 0.9 * log_loss(baseline)


def test_held_out_labels_do_not_leak_into_model(spark, data_dir, scratch):
    requests = read_table(spark, str(data_dir / "sf0.01"), "shop_requests")
    is_held_out = F.col("shop_dttm").cast("date") >= insights.SCORE_FROM
    flipped = requests.withColumn("is_robotic", F.col("is_robotic") != is_held_out)
    original_scores, flipped_scores = (
        dict(
            models.predict_robotic_probabilities(df, insights.SCORE_FROM, scratch)
            .drop("is_robotic")
            .collect()
        )
        for df in (requests, flipped)
    )
    assert original_scores == pytest.approx(flipped_scores)


@pytest.mark.parametrize("flags", [[], [True, True], [True, False]])
def test_model_scores_with_little_or_no_training_data(spark, scratch, flags):
    rows = [
        {"request_id": request_id, "shop_dttm": march(1), "is_robotic": flag}
        for request_id, flag in enumerate([*flags, None])
    ]
    (scored,) = models.predict_robotic_probabilities(
        make_df(spark, "shop_requests", rows), date(2024, 3, 2), scratch
    ).collect()
    assert 0 < scored.robotic_probability < 1
