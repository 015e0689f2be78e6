"""Tests for model accuracy on held-out data and for leakage of that data into training."""

from __future__ import annotations

import random
from datetime import datetime, time

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake import DateRange
from farelake.models import queries
from farelake.models.anomalies import flag_vehicle_days
from farelake.models.churn import HORIZON, score_churn
from farelake.models.demand import forecast_next_week
from farelake.models.route_imputation import impute_routes
from farelake.models.segments import segment_riders
from farelake.sources.dataset import QUARTER, read_events
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.rows import make_event, create_events_df, jan


def test_churn_scores_meet_auc_and_calibration_thresholds_without_leakage(
    spark, sample_dir
):
    scores_df = queries.card_churn_scores(spark, sample_dir)
    churned, scores = np.array(
        collect_rows(scores_df.select("churned", "churn_score"))
    ).T
    auc = (np.sign(scores[churned == 1, None] - scores[churned == 0]).mean() + 1) / 2
    assert auc >= 0.75 and abs(scores.mean() - churned.mean()) <= 0.1

    cutoff = QUARTER.end - HORIZON
    history_only_scores_df = score_churn(
        read_events(spark, sample_dir).filter(col("fecha_evento") <= cutoff), cutoff
    )
    assert_same_rows(history_only_scores_df.drop("churned"), scores_df.drop("churned"))


def test_churn_score_defaults_to_half_without_training_data(spark):
    rows = [make_event("2022-01-20 08:00", card=card) for card in ("A", "B", None)] + [
        make_event("2022-01-22 08:00")
    ]
    assert_same_rows(
        score_churn(create_events_df(spark, rows), jan(21)),
        [("A", 1, 0, 0.5), ("B", 1, 1, 0.5)],
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = np.array(
        collect_rows(queries.rider_segments(spark, sample_dir).drop("user_id"))
    )
    features = rows[:, :3]
    segments = rows[:, 3].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_cards_with_identical_features_get_same_segment(spark):
    rows = [make_event("2022-01-03 08:59", card=card) for card in ("A", "B", "B")] + [
        make_event("2022-01-01 19:00", card="C")
    ]
    actual = {
        card: values
        for card, *values in collect_rows(
            segment_riders(create_events_df(spark, [*rows, make_event(None)]))
        )
    }
    assert (
        actual["A"] == actual["B"]
        and actual["A"][:3] == [1, 0, 0]
        and actual["C"][:3] == [0, 1, 1]
    )
    assert actual["A"][3] != actual["C"][3]


def test_forecast_outperforms_route_mean_baseline_without_leakage(spark, sample_dir):
    sql = """
        SELECT idrutaestacion, count(*) / (83 * 24) FROM silver_events
        WHERE tipoevento = 4 AND idrutaestacion IS NOT NULL
          AND fechahoraevento::DATE BETWEEN '2022-01-01' AND '2022-03-24'
        GROUP BY ALL
    """
    route_means = dict(fetch_sql_rows(sql, sample_dir))
    forecast_rows = collect_rows(queries.route_demand_forecast(spark, sample_dir))
    assert (
        len({row[:2] for row in forecast_rows})
        == len(forecast_rows)
        == 168 * len(route_means)
    )
    assert all(predicted >= 0 for *_, predicted in forecast_rows)
    squared_error = sum(
        (actual - predicted) ** 2 for *_, actual, predicted in forecast_rows
    )
    assert squared_error <= 0.9 * sum(
        (actual - route_means[route]) ** 2 for route, _, actual, _ in forecast_rows
    )

    history_df = read_events(spark, sample_dir).filter(
        "date(fechahoraevento) <= '2022-03-24'"
    )
    history_only_forecast_df = forecast_next_week(
        history_df, DateRange.of("2022-01-01", "2022-03-24")
    )
    assert_same_rows(
        history_only_forecast_df,
        [(route, hour, 0, predicted) for route, hour, _, predicted in forecast_rows],
    )


def test_route_imputation_accuracy_on_held_out_rows(spark, sample_dir):
    held_out_df = queries.missing_route_imputation(spark, sample_dir).filter(
        "idrutaestacion IS NOT NULL"
    )
    total_count, correct_count = held_out_df.selectExpr(
        "count(*)", "count_if(predicted_route = idrutaestacion)"
    ).first()
    assert total_count >= 1000 and correct_count >= 0.85 * total_count


def test_route_imputation_falls_back_from_same_day_to_nearest_day_to_network(spark):
    training_rows = [make_event("2022-01-01 08:00", route="R1")] * 2 + [
        make_event("2022-01-10 08:00", route="R2")
    ]
    held_out_rows = [make_event("2022-01-01 09:00", route="secret")] * 5
    null_route_rows = [
        make_event("2022-01-08 08:00", route=None),
        make_event(vehicle="V2", route=None),
        make_event(None, route=None),
    ]
    imputed_df = impute_routes(
        create_events_df(spark, training_rows + held_out_rows + null_route_rows),
        held_out=F.hour("fechahoraevento") == 9,
    )
    assert_same_rows(
        imputed_df.drop("fechahoraevento"),
        [("V1", "secret", "R1"), ("V1", None, "R2"), ("V2", None, "R1")],
    )


def test_flags_injected_anomalies_but_not_fare_increase(spark):
    rng = random.Random(3)
    period = DateRange(jan(1), jan(28))
    injected_anomalies = {
        ("V1", jan(11)): "silent_reader",
        ("V2", jan(12)): "few_boardings",
        ("V3", jan(13)): "uncollected_fares",
        ("V4", jan(18)): "overcharging",
    }
    rows = [
        make_event(vehicle=None),
        make_event(vehicle="V5", amount=2**31 - 1),
        make_event(vehicle="newcomer", amount=0),
    ]
    for day in period:
        for vehicle in (f"V{i}" for i in range(10)):
            anomaly = injected_anomalies.get((vehicle, day))
            baseline_boardings = rng.binomialvariate(
                80 if day.weekday() >= 5 else 200, 0.3
            )
            boardings = {"silent_reader": 0, "few_boardings": 5}.get(
                anomaly, baseline_boardings
            )
            fare = (100 if day < jan(15) else 130) * {
                "uncollected_fares": 0,
                "overcharging": 2,
            }.get(anomaly, 1)
            rows += [
                make_event(datetime.combine(day, time(8)), vehicle=vehicle, amount=fare)
            ] * boardings
    flagged_df = flag_vehicle_days(create_events_df(spark, rows), period).filter(
        "finding IS NOT NULL"
    )
    assert {
        (row.id_transporte, row.fecha_viaje): row.finding
        for row in flagged_df.collect()
    } == injected_anomalies
