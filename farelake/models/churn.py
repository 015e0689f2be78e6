"""Predict churn for monthly active cards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, datediff, exp, expr, lit, log1p

from farelake.dates import MONTH_DAYS, WEEK_DAYS, DateRange
from farelake.events import select_travels
from farelake.session import checkpoint_to_parquet

HORIZON = timedelta(days=14)

_FEATURE_COLUMNS = ["active_days_30d", "active_days_7d", "idle_days", "known_days"]


def score_churn(
    events: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Estimate the probability of no travel within ``horizon`` for each card active in the 30 days up to ``cutoff``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    by the cutoff. ``churned`` is the observed outcome, as far as the events show; it does not affect
    the score.
    """
    card_features = _build_features(events, cutoff, horizon)
    # Features are small day counts, so the aggregated training set is bounded regardless of the number of cards.
    training_data = checkpoint_to_parquet(
        _build_features(events, cutoff - horizon, horizon)
        .groupBy(*_FEATURE_COLUMNS, "churned")
        .count()
        .orderBy(*_FEATURE_COLUMNS, "churned")
    )
    num_churned, num_cards = training_data.selectExpr(
        "nvl(sum(churned * count), 0)", "nvl(sum(count), 0)"
    ).first()
    probability = (
        _fit_churn_probability(training_data)
        if 0 < num_churned < num_cards
        else lit((num_churned + 1) / (num_cards + 2))
    )
    return card_features.select(
        "user_id", "active_days_30d", "churned", probability.alias("churn_score")
    )


def _build_features(events: DataFrame, cutoff: date, horizon: timedelta) -> DataFrame:
    """Build features and labels for the monthly active cards as of ``cutoff``.

    Bit n of ``days`` is set if the card travelled n days before the cutoff.
    """
    period = DateRange(DateRange.ending(cutoff, MONTH_DAYS).start, cutoff + horizon)
    return (
        select_travels(events, "serialtarjeta", period=period)
        .select(
            col("serialtarjeta").alias("user_id"),
            datediff(lit(cutoff), "fecha_evento").alias("age"),
        )
        .groupBy("user_id")
        .agg(
            expr("bit_or(IF(age >= 0, shiftleft(1, age), 0)) AS days"),
            expr("min(age) FILTER (WHERE age >= 0) AS idle_days"),
            expr("max(age) + 1 AS known_days"),
            expr("int(min(age) >= 0) AS churned"),
        )
        .filter("days != 0")
        .withColumns(
            {
                "active_days_30d": bit_count("days"),
                "active_days_7d": bit_count(col("days").bitwiseAND(2**WEEK_DAYS - 1)),
            }
        )
    )


def _fit_churn_probability(training_data: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so that scoring needs no model object."""
    # Inactivity is a stronger churn signal for a daily rider than for an occasional one.
    activity_rate = col("active_days_30d") / (
        col("known_days") - col("idle_days") + WEEK_DAYS
    )
    features = [
        *map(log1p, _FEATURE_COLUMNS),
        activity_rate,
        log1p(activity_rate * col("idle_days")),
    ]
    estimator = LogisticRegression(
        labelCol="churned", weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector(array(*features)))
    )
    log_odds = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-(log_odds + model.intercept)))
