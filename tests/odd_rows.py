"""Edge-case rows for the input tables. All values, including the malformed text, are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.events import EVENT_COLUMNS, RAW_FIELDS, REFUND, TOP_UP
from tests.rows import make_event, make_raw_row, make_state_row

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A ",
    "NULL",
    'say "hi", \\',
    "line\nbreak",
    "ñandú",
    "～",
    "\U0001f68c",
]
EDGE_CASE_PATHS = [
    "odd/[a] {b}*?.csv",
    "odd/100%25+1.csv",
    "odd/_ñ=1:2.csv",
    "odd/A.csv",
    "odd/a.csv",
    "odd/back\\slash.csv",
]

VALID_TIMESTAMPS = [
    "2022/03/13 02:30:00.5",
    "2022/03/31 23:59:59.999999999",
    "2020/02/29 00:00:00.000",
    "1582/10/10 12:00:00.1",
    "0001/01/01 00:00:00.0",
    "9999/12/31 23:59:59.9",
]
INVALID_TIMESTAMPS = [
    "",
    "2022/04/01 08:00:00",
    "2022/04/01 08:00:00.",
    "2022/04/01 08:00:00.1234567890",
    "2022-04-01 08:00:00.0",
    "2022/4/1 8:00:00.0",
    "2022/02/30 08:00:00.0",
    "2022/04/01 24:00:00.0",
    "2022/04/01 08:00:60.0",
    " 2022/04/01 08:00:00.0",
    "2022/04/01 08:00:00.0\n",
    "2022/04/01 08:00:00.0Z",
]
VALID_INTEGERS = [
    "+7",
    "-0",
    " 7\t",
    "\x0b7\r\n",
    "0" * 30 + "7",
    str(INT_MAX),
    str(INT_MIN),
]
INVALID_INTEGERS = [
    "",
    " ",
    "7.0",
    "7.",
    "1e3",
    "0x7",
    "7L",
    "+",
    "- 7",
    "٧",
    " 7",
    "\x007",
    str(INT_MAX + 1),
]
VALID_DECIMALS = [
    "",
    " \t",
    "-33.",
    "-.5",
    "+1E-2",
    " -33.4\n",
    "-0.0",
    "1e999",
    "1e-999",
]
INVALID_DECIMALS = ["-33,4", "NaN", "Infinity", "1d", "0x1p3", ".", "1e", "1 2"]


def make_edge_case_events() -> list[dict]:
    event_time = "2022-03-15 08:00"
    rows = [
        dict.fromkeys(EVENT_COLUMNS),
        {**dict.fromkeys(EVENT_COLUMNS), "tipoevento": 4},
    ]
    rows += [
        {**make_event(time), name: None}
        for name in EVENT_COLUMNS
        for time in (event_time, "2022-01-01 08:00")
    ]
    rows += [
        make_event(event_time, **{field: text})
        for text in EDGE_CASE_STRINGS
        for field in ("card", "vehicle", "route", "product")
    ]
    rows += [
        make_event(event_time, amount=value, counter=value)
        for value in (INT_MAX, INT_MAX - 1, INT_MIN, 65535, 65537, -1)
    ]
    rows += [
        make_event(event_time, kind=event_type, amount=INT_MAX)
        for event_type in (TOP_UP, REFUND, -4)
    ]
    coordinates = [(nan, nan), (inf, -inf), (0.0, 0.0), (-0.0, 5.0), (0.0, 5.0)]
    coordinates += [(90.0, 180.0), (-90.0, -180.0), (91.0, 0.0)]
    rows += [
        make_event(event_time, card="far", lat=lat, lon=lon) for lat, lon in coordinates
    ]
    timestamps = [
        "0001-01-01 01:00",
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00:00.5",
        "9999-12-31 22:59",
    ]
    timestamps += ["2021-12-31 23:59:59.999", "2022-01-01 00:00", "2022-03-31 23:59"]
    timestamps += ["2022-03-13 02:30", "2022-03-13 03:30"]
    rows += [
        make_event(time, card="clock", kind=event_type)
        for time in timestamps
        for event_type in (4, REFUND)
    ]
    rows += [
        make_event(event_time, day=date(2022, 2, 9), entity=77),
        make_event(event_time, card="first day", amount=None),
    ]
    return rows * 2


def make_edge_case_raw_rows() -> list[dict]:
    rows = [{**dict.fromkeys(RAW_FIELDS), "source_path": "odd/nulls.csv"}]
    rows += [{**make_raw_row(), name: None} for name in RAW_FIELDS]
    rows += [
        make_raw_row(card=text, product=text)
        for text in [*EDGE_CASE_STRINGS, "\r", "a\r\nb", "#", "\x00", "﻿"]
    ]
    rows += [
        make_raw_row(path=path, amount=str(index))
        for index, path in enumerate(EDGE_CASE_PATHS)
    ]
    rows += [
        make_raw_row(time, card="clock", counter=str(index))
        for index, time in enumerate(VALID_TIMESTAMPS)
    ]
    rows += [
        make_raw_row("2022/01/05 08:00:00.0", card="first day", amount=None),
        make_raw_row("2022/03/15 08:00:00.0"),
    ]
    rows += [make_raw_row(amount=text) for text in VALID_INTEGERS] + [
        make_raw_row(lat=text) for text in VALID_DECIMALS
    ]
    rows += [make_raw_row(time, path="odd/bad.csv") for time in INVALID_TIMESTAMPS]
    rows += [
        make_raw_row(counter=text, bus=text, path="odd/bad.csv")
        for text in INVALID_INTEGERS
    ]
    rows += [
        make_raw_row(lon=text, path="odd/mixed.csv")
        for text in [*INVALID_DECIMALS, "1"]
    ]
    return rows * 2


def make_edge_case_state_rows() -> list[dict]:
    return [
        *[make_state_row("twice", [5, 0, 7])] * 2,
        *[make_state_row(None, [7], activity_array=[0])] * 3,
        make_state_row("A", range(1, 31)),
        make_state_row("A", [*range(1, 30), 99]),
        make_state_row("A", [*range(1, 25), 99, *range(26, 31)]),
        make_state_row("", [None]),
        make_state_row("empty", []),
        make_state_row("long", range(1, 41)),
        make_state_row(
            "ragged",
            [1, 2, 3],
            activity_array=[None, 1],
            first_travel_array=[None] * 9,
            ac_bus_array=[],
        ),
        make_state_row("negative", [1, 1], activity_array=[1, -1]),
        make_state_row("old", [1], "2019-05-05"),
    ]


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> None:
    """Copy a dataset's tables to ``output_dir`` with the edge-case rows appended."""
    edge_cases_by_table = {
        "silver_events": make_edge_case_events(),
        "bronze_events": make_edge_case_raw_rows(),
        "bronze_files": [
            {"source_path": path, "arrived_at": datetime(2022, 3, 13, 2, 30)}
            for path in EDGE_CASE_PATHS[:4]
        ],
        "card_state": make_edge_case_state_rows(),
        "starter_ids": [
            {"id": value} for value in (None, -1, -1, -1, 2**63 - 2, -(2**63))
        ],
        "documents": [
            {"text": text}
            for text in (None, "  two  spaces ", "tab\tstays", *EDGE_CASE_STRINGS)
        ],
    }
    for name, rows in edge_cases_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
