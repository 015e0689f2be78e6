"""Preview the date partitions that landing files would affect. An example of SQL across bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder

PREVIEW_STATEMENT = r"""
WITH files AS (
    SELECT source_path, left(fechahoraevento, 10) AS day_text, count(*) AS raw_rows
    FROM {prefix}bronze_events GROUP BY ALL
), dated AS (
    SELECT *, IF(day_text RLIKE r'(?!0000)\d\d\d\d/\d\d/\d\d', try_cast(replace(day_text, '/', '-') AS DATE), NULL)
              AS event_date
    FROM files
), silver AS (
    SELECT fecha_evento AS event_date, count(*) AS events FROM {prefix}silver.events GROUP BY ALL
), gold AS (
    SELECT fecha_viaje AS event_date, sum(cantidad_viajes) AS travels FROM {prefix}gold.hourly_travels GROUP BY ALL
)
SELECT source_path, day_text, raw_rows, event_date, nvl(events, 0) AS silver_rows, nvl(travels, 0) AS gold_travels
FROM dated LEFT JOIN silver USING (event_date) LEFT JOIN gold USING (event_date)
"""


def preview_landing(lake: Lake, landing: LandingFolder) -> DataFrame:
    """Return row counts per file and raw date string, with that date's silver event and gold travel counts."""
    return lake.sql(PREVIEW_STATEMENT.format(prefix=lake.prefix), landing)
