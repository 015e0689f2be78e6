"""Card segmentation by travel time patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, hour, lit

from farelake.events import select_travels
from farelake.functions.times import is_weekend
from farelake.session import checkpoint_to_parquet

_SHARE_COLUMNS = ["morning_share", "evening_share", "weekend_share"]


def compute_travel_time_shares(events: DataFrame) -> DataFrame:
    """Compute each card's share of travels before 09:00, from 19:00 onwards, and at weekends."""
    event_time = col("fechahoraevento")
    conditions = (hour(event_time) < 9, hour(event_time) >= 19, is_weekend(event_time))
    return (
        select_travels(events, "serialtarjeta", "fechahoraevento")
        .groupBy(col("serialtarjeta").alias("user_id"))
        .agg(
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(_SHARE_COLUMNS, conditions)
            )
        )
    )


def segment_riders(events: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each card's travel time shares and its ``segment``, assigned by k-means on the unscaled shares.

    Cards with identical shares are aggregated into one weighted point. The number of segments is capped at the
    number of distinct points.
    """
    features = array_to_vector(array(*_SHARE_COLUMNS))
    card_shares = checkpoint_to_parquet(compute_travel_time_shares(events))
    weighted_points = card_shares.groupBy(*_SHARE_COLUMNS).count()
    segments = min(segments, weighted_points.count())
    if segments < 2:
        return card_shares.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=40,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(weighted_points.withColumn("features", features))
    return model.transform(card_shares.withColumn("features", features)).drop(
        "features"
    )
