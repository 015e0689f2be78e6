"""Fare-card event schema, type codes, and the travel filter used by most jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from farelake.dates import DateRange

EVENT_COLUMNS = {
    "serialtarjeta": "string",  # card serial
    "idsam": "string",  # card reader: a vehicle or a kiosk
    "fechahoraevento": "timestamp_ntz",  # local wall-clock time
    "producto": "string",  # fare product
    "montoevento": "int",  # amount, in whole currency units
    "consecutivoevento": "int",  # per-card event sequence number
    "identidad": "int",  # operating company, called the entity
    "tipoevento": "int",  # event type
    "latitude": "double",
    "longitude": "double",
    "idrutaestacion": "string",  # route or station
    "tipotransporte": "int",  # bus type
    "fecha_evento": "date",  # derived from the timestamp during type conversion
}

# Landing file fields, in file order, and the column holding each raw row's source file path.
RAW_FIELDS = [name for name in EVENT_COLUMNS if name != "fecha_evento"]
SOURCE_PATH = "source_path"

# Natural key: the card serial and sequence number should uniquely identify an event.
EVENT_KEY = ["serialtarjeta", "consecutivoevento"]

# Event type codes (tipoevento).
TOP_UP = 1
TRAVEL = 4
REFUND = 6

# Bus type codes (tipotransporte).
INTERNAL_BUS = 0
NORMAL_BUS = 1
AIR_CONDITIONED_BUS = 3

# Maximum gap between a card's consecutive boardings for them to count as the same journey.
TRANSFER_TIME = timedelta(minutes=60)


def select_travels(
    events_df: DataFrame, *non_null_columns: str, period: DateRange | None = None
) -> DataFrame:
    """Return travel events with no nulls in ``non_null_columns``, optionally filtered to ``period``."""
    conditions = [
        f"tipoevento = {TRAVEL}",
        *(f"{name} IS NOT NULL" for name in non_null_columns),
    ]
    travels_df = events_df.filter(" AND ".join(conditions))
    return (
        travels_df
        if period is None
        else travels_df.filter(period.covers("fecha_evento"))
    )
