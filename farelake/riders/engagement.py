"""Engagement metrics: active card counts, growth accounting and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    stack,
    trunc,
    try_divide,
    when,
)

from farelake.dates import MONTH_DAYS, WEEK_DAYS, DateRange
from farelake.events import select_travels

_ACTIVITY_WINDOW_DAYS = {
    "daily_cards": 1,
    "weekly_cards": WEEK_DAYS,
    "monthly_cards": MONTH_DAYS,
}


def count_active_cards(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute exact daily, weekly and monthly active card counts for every date in ``period``.

    Each travel date covers an interval of up to 30 days that ends before the card's next travel date. A card's
    intervals never overlap, so sums can replace 30 distinct counts. Rows are pre-aggregated by date and
    interval length (``reach``) before being exploded into the dates they cover.
    """
    history = DateRange(period.start - timedelta(days=MONTH_DAYS - 1), period.end)
    active_dates = _get_active_dates(
        select_travels(events, "serialtarjeta", period=history), F.col("fecha_evento")
    )
    interval_days = least(datediff("following", "date"), lit(MONTH_DAYS)).alias("reach")
    exploded_counts = (
        active_dates.groupBy("date", interval_days)
        .count()
        .withColumn("age", explode(sequence(lit(0), F.col("reach") - 1)))
        .select(date_add("date", "age").alias("snapshot_date"), "age", "count")
        .filter(period.covers("snapshot_date"))
    )
    return (
        exploded_counts.unionByName(
            period.calendar(events.sparkSession, "snapshot_date"),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_date")
        .agg(
            *(
                expr(f"sum(IF(age < {span}, count, 0))").alias(name)
                for name, span in _ACTIVITY_WINDOW_DAYS.items()
            )
        )
        .withColumn("stickiness", try_divide("daily_cards", "monthly_cards"))
    )


def account_for_growth(events: DataFrame, period: DateRange) -> DataFrame:
    """Count new, retained, returned and lapsed cards for each week that overlaps ``period``."""
    active_weeks = _get_active_weeks(events, period)
    active_status = (
        when(F.col("preceding").isNull(), "new_cards")
        .when(datediff("date", "preceding") == WEEK_DAYS, "retained_cards")
        .otherwise("returned_cards")
    )
    next_week = date_add("date", WEEK_DAYS)
    churn_status = when(~F.col("following").eqNullSafe(next_week), "lapsed_cards")
    statuses = active_weeks.select(
        stack(lit(2), "date", active_status, next_week, churn_status).alias(
            "week_start", "kind"
        )
    )
    all_weeks = period.calendar(events.sparkSession, "day").select(
        trunc("day", "week"), lit(None)
    )
    status_names = ("new_cards", "retained_cards", "returned_cards", "lapsed_cards")
    return (
        statuses.filter(F.col("week_start") <= period.end)
        .union(all_weeks)
        .groupBy("week_start")
        .agg(
            *(
                count_if(F.col("kind") == status).alias(status)
                for status in status_names
            )
        )
    )


def follow_cohorts(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute weekly cohort retention, grouping cards by their first active week in ``period``."""
    cohort_activity = (
        _get_active_weeks(events, period)
        .groupBy(
            F.col("first").alias("cohort_week"),
            (datediff("date", "first") / WEEK_DAYS).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_cards"))
    )
    cohort_size = F.max("active_cards").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_cards", cohort_size).withColumn(
        "retention", F.col("active_cards") / F.col("cohort_cards")
    )


def tally_active_days(state: DataFrame) -> DataFrame:
    """Build a per-snapshot histogram of cards by number of active days in the last 7 and 30 days."""
    spans = (WEEK_DAYS, MONTH_DAYS)
    active_days_sql = "max(size(filter(slice(activity_array, 1, {span}), active -> active > 0))) AS days_{span}"
    cards = (
        state.filter("user_id IS NOT NULL")
        .groupBy("snapshot_date", "user_id")
        .agg(*(expr(active_days_sql.format(span=span)) for span in spans))
    )
    active_days_by_span = create_map(
        *(col for span in spans for col in (lit(span), F.col(f"days_{span}")))
    )
    histogram = (
        cards.select(
            "snapshot_date",
            explode(active_days_by_span).alias("window_days", "active_days"),
        )
        .groupBy("snapshot_date", "window_days", "active_days")
        .agg(count("*").alias("cards"))
    )
    total_cards = F.sum("cards").over(
        Window.partitionBy("snapshot_date", "window_days")
    )
    return histogram.withColumn("share", F.col("cards") / total_cards)


def _get_active_weeks(events: DataFrame, period: DateRange) -> DataFrame:
    return _get_active_dates(
        select_travels(events, "serialtarjeta", period=period),
        trunc("fecha_evento", "week"),
    )


def _get_active_dates(travels: DataFrame, date_col: Column) -> DataFrame:
    """Return one row per card and active ``date``, with the card's ``first``, ``preceding`` and ``following`` dates.

    ``travels`` is limited to one period, which bounds the size of each card's collected date set.
    """
    cards = travels.groupBy("serialtarjeta").agg(
        sort_array(collect_set(date_col)).alias("dates")
    )
    return cards.selectExpr(
        "dates", "posexplode(dates) AS (position, date)"
    ).selectExpr(
        "date",
        "dates[0] AS first",
        "get(dates, position - 1) AS preceding",
        "get(dates, position + 1) AS following",
    )
