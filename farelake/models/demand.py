"""Forecast hourly demand for each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lit,
    map_from_entries,
    struct,
    try_divide,
    zeroifnull,
)

from farelake.dates import ONE_DAY, WEEK_DAYS, DateRange
from farelake.functions.times import at_hour
from farelake.network.routes import select_route_travels

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 28

# Prior strength: the travels a route needs in a slot for its own pattern to weigh as much as the network's.
PRIOR_TRAVELS = 3.0


def forecast_next_week(events: DataFrame, history: DateRange) -> DataFrame:
    """Run ``forecast_demand`` for the seven days after ``history``."""
    return forecast_demand(
        events, history, DateRange.ending(history.end + WEEK_DAYS * ONE_DAY, WEEK_DAYS)
    )


def forecast_demand(
    events: DataFrame, history: DateRange, forecast_period: DateRange
) -> DataFrame:
    """Return predicted and actual travels for each route in ``history`` and every hour of ``forecast_period``."""
    travels = select_route_travels(events).selectExpr(
        "id_ruta", "date(fechahoraevento) day", "hour(fechahoraevento) hour"
    )
    actuals = (
        travels.filter(forecast_period.covers("day"))
        .groupBy("id_ruta", "day", "hour")
        .count()
    )
    return (
        learn_weekly_rates(travels, history)
        .withColumn("day", forecast_period.each_day())
        .filter(F.weekday("day") == col("weekday"))
        .join(actuals, ["id_ruta", "day", "hour"], "left")
        .select(
            "id_ruta",
            at_hour(col("day"), col("hour")).alias("hora_viaje"),
            zeroifnull("count").alias("actual_travels"),
            col("rate").alias("predicted_travels"),
        )
    )


def learn_weekly_rates(travels: DataFrame, history: DateRange) -> DataFrame:
    """Estimate each route's expected travels, ``rate``, by ``weekday`` (0 is Monday) and ``hour``.

    The baseline is the route's share of the network's weekly profile. It is scaled by the route's
    observed-to-expected ratio for that hour on working days or weekends, estimated as a gamma-Poisson
    posterior mean: low-volume routes shrink toward the network's pattern, while busy ones follow their own.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weights = [(day.weekday(), decay ** (history.end - day).days) for day in history]
    exposure_by_weekday = lit(
        [
            sum((w for day_of_week, w in weights if day_of_week == weekday), 0.0)
            for weekday in range(WEEK_DAYS)
        ]
    )
    exposure = exposure_by_weekday[col("weekday")]

    slots = (
        travels.filter(history.covers("day"))
        .groupBy("id_ruta", (F.weekday("day") * 24 + col("hour")).alias("slot"))
        .agg(F.sum(F.pow(decay, datediff(lit(history.end), "day"))).alias("seen"))
        .groupBy("id_ruta")
        .agg(map_from_entries(collect_list(struct("slot", "seen"))).alias("by_slot"))
        .selectExpr("*", f"explode(sequence(0, {WEEK_DAYS * 24 - 1})) AS slot")
        .selectExpr(
            "id_ruta",
            "int(slot div 24) AS weekday",
            "slot % 24 AS hour",
            "nvl(by_slot[slot], 0) AS seen",
        )
    )
    route_window = Window.partitionBy("id_ruta")
    pooling_window = Window.partitionBy("id_ruta", col("weekday") >= 5, "hour")
    correction = (F.sum("seen").over(pooling_window) + PRIOR_TRAVELS) / (
        F.sum("expected").over(pooling_window) + PRIOR_TRAVELS
    )
    return (
        slots.withColumn(
            "network", F.sum("seen").over(Window.partitionBy("weekday", "hour"))
        )
        .withColumn(
            "expected",
            col("network")
            * F.sum("seen").over(route_window)
            / F.sum("network").over(route_window),
        )
        .withColumn(
            "rate", zeroifnull(try_divide(col("expected") * correction, exposure))
        )
        .select("id_ruta", "weekday", "hour", "rate")
    )
