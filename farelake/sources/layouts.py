"""The lake's data dictionary: name, columns, partitioning and sort order of every stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from farelake.events import EVENT_COLUMNS, RAW_FIELDS, SOURCE_PATH


@dataclass(frozen=True)
class Layout:
    """Definition of a Parquet table ``<namespace>.<table>``, partitioned by ``date_column`` if set.

    ``committed_with`` references another table that is updated in the same commit. The two tables
    share a commit log, so opening either one detects an interrupted write.

    Each task keeps file writers open for up to ``open_dates`` partitions at once, instead of sorting its rows by date.
    """

    name: str
    columns: Mapping[str, str]
    date_column: str | None = None
    sort_by: tuple[str, ...] = ()
    committed_with: Layout | None = None
    open_dates: int = 0


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


BRONZE_COLUMNS = dict.fromkeys([*RAW_FIELDS, SOURCE_PATH], "string")

HOURLY_COLUMNS = {
    "id_transporte": "string",
    "id_ruta": "string",
    "tipo_transporte": "int",
    "latitude": "double",
    "longitude": "double",
    "hora_viaje": "timestamp_ntz",
    "fecha_viaje": "date",
    "total_recaudado": "double",
    "cantidad_tarjetas": "bigint",
    "cantidad_viajes": "bigint",
}
HOURLY_KEY = [
    "id_transporte",
    "id_ruta",
    "tipo_transporte",
    "latitude",
    "longitude",
    "hora_viaje",
    "fecha_viaje",
]

DAILY_COLUMNS = {
    "user_id": "string",
    "is_active_today": "int",
    "num_travels": "bigint",
    "amount_spent": "bigint",
    "num_internal_bus": "bigint",
    "num_normal_bus": "bigint",
    "num_ac_bus": "bigint",
    "first_travel_hour": "bigint",
    "last_travel_hour": "bigint",
    "snapshot_date": "date",
}
CARD_DAY_KEY = ["user_id", "snapshot_date"]

ARRAY_COLUMNS = {
    "activity_array": "array<int>",
    "amount_spent_array": "array<bigint>",
    "internal_bus_array": "array<bigint>",
    "normal_bus_array": "array<bigint>",
    "ac_bus_array": "array<bigint>",
    "first_travel_array": "array<bigint>",
    "last_travel_array": "array<bigint>",
}

STATE_COLUMNS = {"user_id": "string", **ARRAY_COLUMNS, "snapshot_date": "date"}

_METRIC_COLUMNS = {
    "amount_spent": "bigint",
    "num_internal_bus": "bigint",
    "num_normal_bus": "bigint",
    "num_ac_bus": "bigint",
    "median_first_travel_hour": "double",
    "median_last_travel_hour": "double",
}

CUMULATED_COLUMNS = {
    "user_id": "string",
    "is_daily_active": "int",
    "is_monthly_active": "int",
    "is_weekly_active": "int",
    **ARRAY_COLUMNS,
    **{
        f"{name}_{window}": data_type
        for window in ("7d", "30d")
        for name, data_type in _METRIC_COLUMNS.items()
    },
    "snapshot_date": "date",
}

# In addition to the event, silver stores each row's source file and the number of identical rows it represents.
SILVER_EVENTS = Layout(
    "silver.events",
    {**EVENT_COLUMNS, SOURCE_PATH: "string", "copies": "bigint"},
    "fecha_evento",
    ("fechahoraevento",),
)
QUARANTINE = Layout(
    "silver.quarantine",
    {**BRONZE_COLUMNS, "bad_columns": "array<string>", "reason": "string"},
    committed_with=SILVER_EVENTS,
)
FILE_LEDGER = Layout(
    "silver.file_ledger",
    {
        SOURCE_PATH: "string",
        "run_no": "int",
        "status": "string",
        "loaded_rows": "bigint",
        "bad_rows": "bigint",
        "dates": "array<date>",
        "travel_dates": "array<date>",
    },
    committed_with=SILVER_EVENTS,
)

HOURLY_TRAVELS = Layout(
    "gold.hourly_travels",
    {**HOURLY_COLUMNS, "loaded_timestamp": "timestamp_ntz"},
    "fecha_viaje",
    ("hora_viaje",),
)
HOURLY_TRAVELS_AUDIT = Layout(
    "gold.hourly_travels_audit",
    {**HOURLY_TRAVELS.columns, "failed_tests": "array<string>"},
    committed_with=HOURLY_TRAVELS,
)
DAILY_ACTIVITY = Layout("gold.daily_activity", DAILY_COLUMNS, "snapshot_date")
DAILY_CHANGES = Layout(
    "gold.daily_changes",
    {
        "user_id": "string",
        "snapshot_date": "date",
        **dict.fromkeys(
            ["travels_before", "travels_after", "amount_before", "amount_after"],
            "bigint",
        ),
        "run_no": "int",
    },
    committed_with=DAILY_ACTIVITY,
)
CUMULATED_ACTIVITY = Layout(
    "gold.cumulated_activity", CUMULATED_COLUMNS, "snapshot_date", open_dates=40
)
RESTATEMENTS = Layout(
    "gold.restatements",
    {
        "user_id": "string",
        "snapshot_date": "date",
        "active_days_7d": "int",
        "active_days_30d": "int",
        "amount_spent_7d": "bigint",
        "amount_spent_30d": "bigint",
        "previous_amount_30d": "bigint",
        "delivery": "string",
    },
    committed_with=CUMULATED_ACTIVITY,
)
CARRIED_STATE = Layout("gold.carried_state", STATE_COLUMNS, "snapshot_date")
RETIRED_STATE = Layout(
    "gold.retired_state",
    {**STATE_COLUMNS, "reason": "string", "copies": "bigint"},
    "snapshot_date",
    committed_with=CARRIED_STATE,
)
ABSORBED_RUNS = Layout("gold.absorbed_runs", {"run_no": "int"})
DAILY_METRICS = [
    "silver_rows",
    "travels",
    "revenue",
    "daily_cards",
    "weekly_cards",
    "monthly_cards",
]
PUBLISHED_FIGURES = Layout(
    "gold.published_figures",
    {
        "run_date": "date",
        "day": "date",
        **dict.fromkeys(DAILY_METRICS, "bigint"),
        "run_no": "int",
    },
    "run_date",
    ("day",),
)
STARTER = Layout("gold.starter", {"id": "bigint"})
ROUTE_CARD_SKETCHES = Layout(
    "gold.route_card_sketches",
    {
        "id_ruta": "string",
        "travels": "bigint",
        "cards_sketch": "binary",
        "fecha_evento": "date",
    },
    "fecha_evento",
)

# Tables maintained by streaming jobs. Some only store state between micro-batches.
LIVE_EVENTS = Layout(
    "live.distinct_events", EVENT_COLUMNS, "fecha_evento", ("fechahoraevento",)
)
LIVE_DAILY_ACTIVITY = Layout("live.daily_activity", DAILY_COLUMNS, "snapshot_date")
LIVE_HOURLY_TRAVELS = Layout(
    "live.hourly_travels", HOURLY_COLUMNS, "fecha_viaje", ("hora_viaje",)
)
LIVE_HOURLY_CARDS = Layout(
    "live.hourly_cards",
    {**{name: HOURLY_COLUMNS[name] for name in HOURLY_KEY}, "card": "string"},
    "fecha_viaje",
    committed_with=LIVE_HOURLY_TRAVELS,
)
LIVE_CARD_STATE = Layout(
    "live.card_state",
    {
        "user_id": "string",
        "first_date": "date",
        "spent_by_date": "map<date, bigint>",
        "is_folded": "boolean",
    },
)
LIVE_ROUTE_QUARTERS = Layout(
    "live.route_quarters",
    {
        "id_ruta": "string",
        "quarter_start": "timestamp_ntz",
        "travels": "bigint",
        "revenue": "bigint",
        "day": "date",
    },
    "day",
)
LIVE_VEHICLE_SPELLS = Layout(
    "live.vehicle_spells",
    {
        "id_transporte": "string",
        "first_boarding": "timestamp_ntz",
        "last_boarding": "timestamp_ntz",
        "travels": "bigint",
        "revenue": "bigint",
        "day": "date",
    },
    "day",
)
LIVE_QUALITY = Layout(
    "live.travel_faults",
    {
        "identidad": "int",
        "fecha_evento": "date",
        "travels": "bigint",
        "null_vehicle": "bigint",
        "null_route": "bigint",
        "null_amount": "bigint",
        "negative_amount": "bigint",
        "faulty_travels": "bigint",
    },
)
_CHARGE_COLUMNS = {"serialtarjeta": "string", "idsam": "string", "montoevento": "int"}
LIVE_REFUNDS = Layout(
    "live.refund_matches",
    {
        **_CHARGE_COLUMNS,
        "refunded_at": "timestamp_ntz",
        "charged_at": "timestamp_ntz",
        "day": "date",
    },
    "day",
)
LIVE_FARES = Layout(
    "live.fares",
    {**_CHARGE_COLUMNS, "time": "timestamp_ntz", "day": "date"},
    "day",
    committed_with=LIVE_REFUNDS,
)

LAYOUTS = {
    layout.name: layout
    for layout in list(globals().values())
    if isinstance(layout, Layout)
}
