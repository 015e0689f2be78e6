"""Entry points that train and apply the models on an exported dataset."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import minute

from farelake.dates import WEEK_DAYS, DateRange
from farelake.models.anomalies import flag_vehicle_days
from farelake.models.churn import HORIZON, score_churn
from farelake.models.demand import forecast_next_week
from farelake.models.route_imputation import impute_routes
from farelake.models.segments import segment_riders
from farelake.sources.dataset import QUARTER, read_events


def card_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monthly active card's probability of not travelling in the quarter's last two weeks."""
    return score_churn(read_events(spark, data_dir), cutoff=QUARTER.end - HORIZON)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into five segments by when they travel."""
    return segment_riders(read_events(spark, data_dir))


def route_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's hourly travels in the quarter's last week from the preceding weeks."""
    history = DateRange(QUARTER.start, QUARTER.end - timedelta(days=WEEK_DAYS))
    return forecast_next_week(read_events(spark, data_dir), history)


def missing_route_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing routes, also predicting travels in every tenth minute as a holdout set."""
    return impute_routes(
        read_events(spark, data_dir), held_out=minute("fechahoraevento") % 10 == 0
    )


def vehicle_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle-day in the quarter for signs of a broken reader or uncollected fares."""
    return flag_vehicle_days(read_events(spark, data_dir), QUARTER)
