"""Probability models for clicks and for automated searches.

Both use high-cardinality categorical features. Each feature is target-encoded as the smoothed log-odds
of its level, and a logistic regression is fitted on the encodings. Level statistics are joined rather
than collected, so the driver only needs one coefficient per feature.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.times import epoch_date
from feedworks.operators.joins import fits_broadcast
from feedworks.operators.shopping import MARKET_KEY, deduplicate_requests
from feedworks.scratch import Scratch
from feedworks.sources.feeds import EVENTS

_FOLDS = 10
_MIN_PROBABILITY = 1e-6


class Feature(NamedTuple):
    """A categorical feature. Each level is smoothed towards the base rate with ``prior_rows`` pseudo-observations."""

    level: Column
    prior_rows: int


def predict_unlabelled(
    examples: DataFrame,
    features: Mapping[str, Feature],
    id_column: str,
    scratch: Scratch,
) -> DataFrame:
    """Train on the examples with a boolean ``label`` and return the unlabelled ones with a predicted ``probability``.

    Training examples use out-of-fold encoding to prevent target leakage, which would otherwise make
    high-cardinality features appear more predictive than they are.
    """
    levels = {
        f"{name}_level": F.xxhash64(feature.level) for name, feature in features.items()
    }
    prepared = scratch.keep(examples).withColumns(
        {**levels, "fold": F.pmod(F.hash(id_column), F.lit(_FOLDS))}
    )
    unlabelled = prepared.filter(F.isnull("label"))
    # Collapse identical examples into weighted rows, so training cost scales with distinct examples, not traffic.
    grouped = prepared.filter(F.col("label").isNotNull()).groupBy(
        *levels, "fold", "label"
    )
    training = scratch.keep(grouped.agg(F.count("*").alias("weight")))
    row_count, positive_count = training.agg(*_weighted_count_exprs()).first()
    base_rate = (positive_count + 1) / (row_count + 2)
    if positive_count in (0, row_count):
        return unlabelled.select(
            *examples.columns, F.lit(base_rate).alias("probability")
        ).drop("label")

    statistics = scratch.keep(
        _compute_level_statistics(training, list(levels)), partition_by="feature"
    )
    can_broadcast = fits_broadcast(statistics)
    log_odds = {
        name: _log_odds_ratio(base_rate, feature.prior_rows).alias(f"{name}_odds")
        for name, feature in features.items()
    }

    def encode_features(df: DataFrame) -> DataFrame:
        for index, name in enumerate(features):
            counts = statistics.filter(F.col("feature") == index).withColumnRenamed(
                "level", f"{name}_level"
            )
            joined = df.join(
                F.broadcast(counts) if can_broadcast else counts,
                f"{name}_level",
                "left",
            )
            df = joined.select(*df.columns, log_odds[name])
        return df

    probability = _fit_logistic_regression(
        encode_features(training), [f"{name}_odds" for name in features], row_count
    )
    return (
        encode_features(unlabelled)
        .select(*examples.columns, probability.alias("probability"))
        .drop("label")
    )


def _fit_logistic_regression(
    training: DataFrame, feature_columns: list[str], row_count: int
) -> Column:
    """Fit a logistic regression and return its probability expression, clipped to exclude 0 and 1."""
    vectors = training.withColumns(
        {
            "features": array_to_vector(F.array(*feature_columns)),
            "label": F.col("label").cast("int"),
        }
    )
    # The weak regularization only matters for tiny inputs, where it keeps the coefficients finite.
    model = LogisticRegression(
        weightCol="weight", maxIter=30, tol=1e-4, regParam=1 / row_count
    ).fit(vectors)
    terms = (
        float(coef) * F.col(name)
        for coef, name in zip(model.coefficients, feature_columns, strict=True)
    )
    probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return F.greatest(
        F.lit(_MIN_PROBABILITY), F.least(F.lit(1 - _MIN_PROBABILITY), probability)
    )


def _weighted_count_exprs() -> list[Column]:
    """Return aggregate expressions for the weighted ``rows`` and ``positives`` counts."""
    positives = F.sum(F.when(F.col("label"), F.col("weight")))
    return [
        F.zeroifnull(F.sum("weight")).alias("rows"),
        F.zeroifnull(positives).alias("positives"),
    ]


def _compute_level_statistics(
    training: DataFrame, level_columns: list[str]
) -> DataFrame:
    """Count rows and positives per feature and level, both as totals and as per-fold arrays."""
    melted = training.select(
        "fold",
        "label",
        "weight",
        F.posexplode(F.array(*level_columns)).alias("feature", "level"),
    )
    aggregates = []
    for metric in ("rows", "positives"):
        by_fold = (
            F.expr(f"sum(if(fold = {fold}, {metric}, 0))") for fold in range(_FOLDS)
        )
        aggregates += [
            F.sum(metric).alias(metric),
            F.array(*by_fold).alias(f"{metric}_by_fold"),
        ]
    return (
        melted.groupBy("feature", "level", "fold")
        .agg(*_weighted_count_exprs())
        .groupBy("feature", "level")
        .agg(*aggregates)
    )


def _log_odds_ratio(base_rate: float, prior_rows: int) -> Column:
    """Return the smoothed log-odds of a row's level minus the overall log-odds, or 0 for an unseen level."""

    def count_out_of_fold(metric: str) -> Column:
        in_fold_count = F.when(
            F.col("label").isNotNull(), F.get(f"{metric}_by_fold", F.col("fold"))
        ).otherwise(0)
        return F.zeroifnull(F.col(metric) - in_fold_count)

    positives = count_out_of_fold("positives") + prior_rows * base_rate
    negatives = (
        count_out_of_fold("rows")
        - count_out_of_fold("positives")
        + prior_rows * (1 - base_rate)
    )
    return F.log(positives / negatives) - math.log(base_rate / (1 - base_rate))


def predict_click_probabilities(
    events: DataFrame, placements: DataFrame, score_from: date, scratch: Scratch
) -> DataFrame:
    """Train on impressions before ``score_from`` and predict ``click_probability`` for the rest."""
    impressions = (
        EVENTS.complete_rows(events)
        .groupBy(
            "auction_id_64",
            epoch_date(F.col("date_time")).alias("transaction_dt"),
            "tag_id",
            F.col("line_item_id").alias("campaign_id"),
            "creative_id",
        )
        .agg(
            F.bool_or(F.col("is_click") == 1).alias("clicked"),
            F.bool_or(F.col("is_imp") == 1).alias("was_shown"),
        )
        .filter("was_shown")
        .drop("was_shown")
    )
    slots = placements.groupBy(F.col("placement_id").alias("tag_id")).agg(
        F.max(F.struct("publisher_name", "page_cd", "position")).alias("slot")
    )
    label = F.when(F.col("transaction_dt") < score_from, F.col("clicked"))
    features = {
        "tag": Feature(F.col("tag_id"), 20),
        "campaign": Feature(F.col("campaign_id"), 100),
        "creative": Feature(F.col("creative_id"), 200),
        "publisher": Feature(F.col("slot.publisher_name"), 20),
        "page": Feature(F.upper("slot.page_cd"), 20),
        "position": Feature(F.upper("slot.position"), 20),
    }
    examples = impressions.join(slots, "tag_id", "left").withColumn("label", label)
    scored = predict_unlabelled(examples, features, "auction_id_64", scratch)
    return scored.select(
        *impressions.columns, F.col("probability").alias("click_probability")
    )


def predict_robotic_probabilities(
    requests: DataFrame, score_from: date, scratch: Scratch
) -> DataFrame:
    """Train on labelled requests before ``score_from`` and predict ``robotic_probability`` for the rest."""
    shop_date = F.col("shop_dttm").cast("date")
    lead_days = F.datediff("travel_dt", shop_date)
    features = {
        "agency": Feature(F.col("agency_cd"), 4),
        "route": Feature(F.concat_ws(">", *map(F.upper, MARKET_KEY)), 200),
        "hour": Feature(F.hour("shop_dttm"), 20),
        # Buckets widen with lead time: a one-day difference matters for next week's trip, but not for next year's.
        "lead_time": Feature(
            F.signum(lead_days) * F.floor(2 * F.sqrt(F.abs(lead_days))), 5
        ),
    }
    searches = deduplicate_requests(
        requests, "shop_dttm", "agency_cd", *MARKET_KEY, "travel_dt", "is_robotic"
    )
    examples = searches.withColumn(
        "label", F.when(shop_date < score_from, F.col("is_robotic"))
    )
    scored = predict_unlabelled(examples, features, "request_id", scratch)
    return scored.select(
        "request_id", "is_robotic", F.col("probability").alias("robotic_probability")
    )
