"""Test data builders with defaults, so each test specifies only the relevant fields."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.events import EVENT_COLUMNS, RAW_FIELDS, REFUND, TOP_UP, TRAVEL
from farelake.sources.layouts import (
    ARRAY_COLUMNS,
    BRONZE_COLUMNS,
    STATE_COLUMNS,
    to_ddl,
)

_COLUMN_ALIASES = {
    "card": "serialtarjeta",
    "vehicle": "idsam",
    "product": "producto",
    "amount": "montoevento",
    "counter": "consecutivoevento",
    "entity": "identidad",
    "kind": "tipoevento",
    "lat": "latitude",
    "lon": "longitude",
    "route": "idrutaestacion",
    "bus": "tipotransporte",
    "day": "fecha_evento",
    "path": "source_path",
}
_DEFAULT_FIELDS = {
    "card": "A",
    "vehicle": "V1",
    "product": "GEN",
    "amount": 100,
    "counter": 1,
    "entity": 1,
    "kind": TRAVEL,
    "lat": -33.45,
    "lon": -70.65,
    "route": "R1",
    "bus": 1,
}


def jan(day: int) -> date:
    """Return the given day of January 2022. Days past 31 roll over into February."""
    return date(2021, 12, 31) + timedelta(days=day)


def make_event(time: str | datetime | None = "2022-01-01 08:00", **fields) -> dict:
    """Build a typed travel event. The event date is derived from ``time`` unless ``day`` is given."""
    event_time = datetime.fromisoformat(time) if isinstance(time, str) else time
    fields = {**_DEFAULT_FIELDS, "day": event_time and event_time.date(), **fields}
    return {
        "fechahoraevento": event_time,
        **{_COLUMN_ALIASES[name]: value for name, value in fields.items()},
    }


def make_raw_row(time: str | None = "2022/04/01 08:00:00.0", **fields) -> dict:
    """Build a raw travel event, using valid defaults for any fields not overridden."""
    fields = {
        **{name: str(value) for name, value in _DEFAULT_FIELDS.items()},
        "path": "a.csv",
        **fields,
    }
    return {
        "fechahoraevento": time,
        **{_COLUMN_ALIASES[name]: value for name, value in fields.items()},
    }


def make_state_row(
    card_id: str | None,
    amounts: Sequence[int | None],
    snapshot_date: str = "2021-12-31",
    **arrays,
) -> dict:
    """Build a card state row. A day is active unless its amount is 0; unspecified arrays default to the activity flags."""
    activity = [int(amount != 0) for amount in amounts]
    arrays = {
        **dict.fromkeys(ARRAY_COLUMNS, activity),
        "amount_spent_array": list(amounts),
        **arrays,
    }
    return {
        "user_id": card_id,
        **arrays,
        "snapshot_date": date.fromisoformat(snapshot_date),
    }


def create_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require Python workers."""
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def create_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, EVENT_COLUMNS, rows)


def create_bronze_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, BRONZE_COLUMNS, rows)


def create_state_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, STATE_COLUMNS, rows)


def generate_random_events(
    seed: int, count: int, days: int = 5, **choices: Sequence
) -> list[dict]:
    """Generate events from 1 January with low-cardinality, nullable fields. About a third use the skewed card ``hot``."""
    rng = random.Random(seed)
    choices = {
        "card": ["hot", "hot", "hot", "A", "B", "C", "D", "", None],
        "vehicle": ["V1", "V2", None],
        "amount": [100, 100, 250, -30, None],
        "kind": [TRAVEL, TRAVEL, TRAVEL, TRAVEL, REFUND, TOP_UP],
        "route": ["R1", "R2", None],
        "bus": [0, 1, 3, 9, None],
        **choices,
    }
    timestamps = (
        datetime(2022, 1, 1) + timedelta(minutes=5 * rng.randrange(288 * days))
        for _ in range(count)
    )
    return [
        make_event(
            time, **{name: rng.choice(values) for name, values in choices.items()}
        )
        for time in timestamps
    ]


def to_raw_row(row: Mapping, path: str) -> dict:
    """Convert a typed event to the raw string format used in landing files."""
    fields = {
        name: None if row[name] is None else str(row[name]) for name in RAW_FIELDS
    }
    return {
        **fields,
        "fechahoraevento": f"{row['fechahoraevento']:%Y/%m/%d %H:%M:%S.%f}",
        "source_path": path,
    }


def write_landing_files(landing_dir: Path, rows: Iterable[Mapping]) -> str:
    """Append each raw row to the CSV file at its ``source_path`` and return the landing directory."""
    for row in rows:
        fields = (
            "" if row[name] is None else '"{}"'.format(row[name].replace('"', '""'))
            for name in RAW_FIELDS
        )
        path = landing_dir / row["source_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as csv_file:
            csv_file.write(",".join(fields) + "\n")
    return str(landing_dir)
