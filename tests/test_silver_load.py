"""Tests for loading and merging landing files. The corrupt field values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from farelake.silver import load
from farelake.sources.landing import LandingFolder
from farelake.sources.layouts import QUARANTINE, SILVER_EVENTS
from farelake.streaming.ingest import start_silver_ingest
from tests.comparison import assert_same_rows, collect_rows
from tests.lakes import Stopped, reopen_lake, fail_after_renames
from tests.odd_rows import EDGE_CASE_STRINGS
from tests.rows import create_bronze_df, write_landing_files, make_raw_row

SPECIAL_CHARS_PATH = "2022-04-06/e1/depot's [2] ñ 100%+.csv"


def read_card_ids(lake, layout=SILVER_EVENTS):
    return sorted(
        card_id
        for (card_id,) in collect_rows(lake.read(layout).select("serialtarjeta"))
    )


def test_landing_files_round_trip_all_fields_and_paths(spark, tmp_path):
    rows = [
        make_raw_row(card=text, bus=text, path=SPECIAL_CHARS_PATH)
        for text in [*EDGE_CASE_STRINGS, None]
    ] + [make_raw_row(path="b.csv")]
    landing = LandingFolder(spark, write_landing_files(tmp_path, rows), multiline=True)
    assert_same_rows(landing.read(), create_bronze_df(spark, rows))
    assert_same_rows(
        landing.list_files().select("source_path"), [(SPECIAL_CHARS_PATH,), ("b.csv",)]
    )


def test_loaded_files_are_not_opened_again(spark, lake, tmp_path):
    load.load_bronze(lake, create_bronze_df(spark, [make_raw_row(path="old.csv.gz")]))
    (tmp_path / "old.csv.gz").write_text("reading this as gzip would fail")
    landing = LandingFolder(
        spark,
        write_landing_files(
            tmp_path,
            [
                make_raw_row(card="B", path="b.csv"),
                make_raw_row(card="C", path=SPECIAL_CHARS_PATH),
            ],
        ),
    )

    assert load.load_one_file(lake, landing.read(), "unknown.csv") is None
    load.load_one_file(lake, landing.read(), SPECIAL_CHARS_PATH)
    assert read_card_ids(lake) == ["A", "C"]
    load.load_landing_folder(lake, landing)
    assert read_card_ids(lake) == ["A", "B", "C"]


@pytest.mark.parametrize("renames", [0, 2, 4])
def test_retrying_interrupted_load_does_not_lose_or_duplicate_rows(
    spark, lake, renames
):
    bronze_df = create_bronze_df(
        spark,
        [
            make_raw_row(card="A"),
            make_raw_row("2022/04/02 08:00:00.0", card="B"),
            make_raw_row("never", card="bad"),
        ],
    )
    with pytest.raises(Stopped):
        load.load_bronze(fail_after_renames(lake, renames), bronze_df)
    load.load_bronze(reopen_lake(lake), bronze_df)
    assert read_card_ids(lake) == ["A", "B"] and read_card_ids(lake, QUARANTINE) == [
        "bad"
    ]


CSV_LINES = [
    'whole,"V,1",2022/04/01 08:00:00.0,GEN,100,1,1,4,-33.45,-70.66,R1,1',
    'short,"a "",,,,,,,,,,,,"" b",2022/04/01 08:00:00.0,GEN,100',
    'commas,"V,1",2022/04/01 08:00:00.0,GEN,100,1,1,4,-33,45,-70,66,R1,1',
    "shifted,V1,2022/04/01 08:00:00.0,GEN,100,1,1,4,-33,45,,,",
]


@pytest.mark.parametrize(
    ("delimiter", "multiline"), [(",", False), ("\t", False), ("|", True)]
)
def test_extra_fields_are_appended_to_last_column(
    spark, tmp_path, delimiter, multiline
):
    (tmp_path / "a.csv").write_text("\n".join(CSV_LINES).replace(",", delimiter))
    df = (
        LandingFolder(spark, str(tmp_path), delimiter, multiline)
        .read()
        .select("serialtarjeta", "tipotransporte")
    )
    assert_same_rows(
        df, [("whole", "1"), ("short", None), ("commas", "66,R1,1"), ("shifted", ",")]
    )
