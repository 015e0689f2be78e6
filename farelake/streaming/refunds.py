"""Match refunds to their original fares, regardless of arrival order."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when, year
from pyspark.sql.streaming import StreamingQuery

from farelake.dates import distinct_dates
from farelake.events import REFUND, TRAVEL
from farelake.operators.neighbours import asof_join
from farelake.session import checkpoint_to_parquet
from farelake.sources.lake import Lake
from farelake.sources.layouts import LIVE_FARES, LIVE_REFUNDS
from farelake.sources.table import Table
from farelake.streaming.runner import start_stream

REFUND_WINDOW = timedelta(minutes=15)

_CHARGE_KEY = ["serialtarjeta", "idsam", "montoevento"]
_REFUND_KEY = [*_CHARGE_KEY, "refunded_at", "day"]


def match_refunds(refunds: DataFrame, fares: DataFrame) -> DataFrame:
    """As-of join each distinct refund to the latest fare with the same card, reader and amount in ``REFUND_WINDOW``."""
    matched = asof_join(
        refunds, fares, _CHARGE_KEY, "time", REFUND_WINDOW, "charged_at"
    )
    return matched.withColumnRenamed("time", "refunded_at")


def start_refund_matching(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert refund matches into ``live.refund_matches`` and store fares in ``live.fares``.

    New refunds are matched against their cards' fares. A late-arriving fare may be a better match for a stored
    refund, so stored refunds for the new fares' cards are rematched, keeping the match with the latest charge time.
    """
    matches = lake.table(LIVE_REFUNDS)
    fares = lake.table(LIVE_FARES)

    def keep_latest_match(df: DataFrame) -> DataFrame:
        return df.groupBy(*_REFUND_KEY).agg(F.max("charged_at").alias("charged_at"))

    def upsert_matches(batch: DataFrame, commit_key: str) -> None:
        batch = checkpoint_to_parquet(batch.distinct())
        new_fares, new_refunds = (
            batch.filter(f"tipoevento = {kind}").drop("tipoevento")
            for kind in (TRAVEL, REFUND)
        )
        affected_refunds = _read_match_candidates(
            matches, new_fares, REFUND_WINDOW
        ).select(*_CHARGE_KEY, "refunded_at", "day")
        candidate_fares = _read_match_candidates(
            fares, new_refunds, -REFUND_WINDOW
        ).unionByName(new_fares)
        updates = match_refunds(
            checkpoint_to_parquet(new_refunds.union(affected_refunds)), candidate_fares
        )
        updates = updates.withColumn("day", col("refunded_at").cast("date"))
        matches.commits.commit(
            [
                matches.stage_merge(updates, _REFUND_KEY, keep_latest_match),
                fares.stage(new_fares),
            ],
            commit_key,
        )

    charges = (
        events.filter(col("tipoevento").isin(TRAVEL, REFUND))
        .selectExpr(
            *_CHARGE_KEY,
            "fechahoraevento AS time",
            "date(fechahoraevento) AS day",
            "tipoevento",
        )
        .dropna()
    )
    return start_stream(charges, matches, upsert_matches, every)


def _read_match_candidates(
    table: Table, charges: DataFrame, offset: timedelta
) -> DataFrame:
    """Read rows matching a charge's card, reader and amount from the date partitions of ``time`` and ``time + offset``."""
    boundary_date = (col("time") + offset).cast("date")
    dates = explode(
        array("day", when(year(boundary_date).between(MINYEAR, MAXYEAR), boundary_date))
    )
    return table.read(distinct_dates(charges, dates)).join(
        charges, _CHARGE_KEY, "left_semi"
    )
