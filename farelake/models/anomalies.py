"""Detect days on which a vehicle's card reader deviates from its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    median,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from farelake.dates import DateRange
from farelake.events import select_travels
from farelake.network.revenue import TARIFF_KEY, get_modal_fares
from farelake.session import checkpoint_to_parquet

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def flag_vehicle_days(
    events: DataFrame, period: DateRange, threshold: float = 4.0, min_days: int = 7
) -> DataFrame:
    """Score every day between a vehicle's first and last in ``period`` against that vehicle's baseline.

    Boardings are normalized by the daily network total, so that weekends and stoppages are not
    flagged. Revenue is normalized by the day's modal fares, so that passes and fare increases are
    not either. Scores are robust z-scores around the vehicle's median, and a score beyond
    ``threshold`` produces a ``finding``. A vehicle active on fewer than ``min_days`` days has no
    baseline yet, so its scores and findings are null.
    """
    vehicle_days = _fill_missing_days(_aggregate_vehicle_days(events, period))
    vehicle_window = Window.partitionBy("id_transporte")
    travels = col("travels")
    expected = col("expected_travels")
    fares = col("fares")

    baselines = vehicle_days.withColumns(
        {
            "expected_travels": median(travels / col("network")).over(vehicle_window)
            * col("network"),
            "usual_share": median("collected_share").over(vehicle_window),
            "is_known": count_if(travels > 0).over(vehicle_window) >= min_days,
        }
    )
    # Stabilize the variance of both residuals so that sampling noise is at most about 1 at any daily volume.
    residuals = baselines.withColumns(
        {
            "travels_gap": 2 * (sqrt(travels + 3 / 8) - sqrt(expected + 3 / 8)),
            "takings_gap": 2
            * (col("collected_share") - col("usual_share"))
            * sqrt(fares),
        }
    )

    def robust_z_score(residual_column: str) -> Column:
        robust_stddev = greatest(
            _MAD_TO_STDDEV * median(F.abs(residual_column)).over(vehicle_window),
            lit(1.0),
        )
        return when(col("is_known"), col(residual_column) / robust_stddev)

    finding = (
        when(
            col("travels_score") < -threshold,
            when(travels == 0, "silent_reader").otherwise("few_boardings"),
        )
        .when(col("takings_score") < -threshold, "uncollected_fares")
        .when(col("takings_score") > threshold, "overcharging")
    )
    return residuals.select(
        "id_transporte",
        col("fecha_evento").alias("fecha_viaje"),
        "travels",
        "expected_travels",
        "revenue",
        "collected_share",
        robust_z_score("travels_gap").alias("travels_score"),
        robust_z_score("takings_gap").alias("takings_score"),
    ).withColumn("finding", finding)


def _aggregate_vehicle_days(events: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate by vehicle and day. ``collected_share`` is the mean fraction paid of the ``fares`` that were due."""
    charges = (
        select_travels(events, "idsam", period=period)
        .groupBy("idsam", *TARIFF_KEY, "montoevento")
        .count()
    )
    count = col("count")
    amount = zeroifnull("montoevento")
    is_due = col("usual_fare") > 0
    # Clip the ratio so that a single outlier cannot dominate a day.
    paid_ratio = when(
        is_due, least(greatest(amount / col("usual_fare"), lit(0.0)), lit(2.0))
    )
    fare_count = F.sum(when(is_due, count))
    return checkpoint_to_parquet(
        charges.join(get_modal_fares(charges.dropna()), TARIFF_KEY, "left")
        .groupBy(col("idsam").alias("id_transporte"), "fecha_evento")
        .agg(
            F.sum(count).alias("travels"),
            F.sum(count * amount).alias("revenue"),
            fare_count.alias("fares"),
            (F.sum(count * paid_ratio) / fare_count).alias("collected_share"),
        )
    )


def _fill_missing_days(observed: DataFrame) -> DataFrame:
    """Zero-fill days on which the network ran but a vehicle did not report, and add daily ``network`` travels."""
    network_totals = observed.groupBy("fecha_evento").agg(
        F.sum("travels").alias("network")
    )
    days = sequence(F.min("fecha_evento"), F.max("fecha_evento"))
    date_ranges = observed.groupBy("id_transporte").agg(days.alias("days"))
    return (
        date_ranges.select("id_transporte", explode("days").alias("fecha_evento"))
        .join(network_totals, "fecha_evento")
        .join(observed, ["id_transporte", "fecha_evento"], "left")
        .fillna(0, ["travels", "revenue"])
    )
