"""Tests comparing approximate queries with exact results from DuckDB."""

from __future__ import annotations

from math import ceil, floor

import pytest

from farelake.sketches import queries
from tests.comparison import collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(
        error <= max(0.15 * exact, 3) and (exact > 0 or error == 0)
        for error, exact in errors
    )
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_cards_per_route_and_month(spark, data_dir):
    sql = """
        SELECT idrutaestacion, date_trunc('month', fecha_evento)::DATE, count(*), count(DISTINCT serialtarjeta)
        FROM silver_events WHERE tipoevento = 4 AND (serialtarjeta || idrutaestacion || fecha_evento) IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = sorted(collect_rows(queries.approx_route_cards(spark, data_dir)))
    exact_rows = sorted(fetch_sql_rows(sql, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert_close_counts(
        (approx[3], exact[3]) for approx, exact in zip(approx_rows, exact_rows)
    )


def test_rolling_cards_per_entity(spark, data_dir):
    sql = """
        WITH travels AS (
            FROM silver_events WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND identidad IS NOT NULL
            AND fecha_evento BETWEEN '2022-01-01' AND '2022-03-31'
        )
        SELECT identidad, day, count(DISTINCT serialtarjeta) FILTER (day - fecha_evento BETWEEN 0 AND 6),
               count(DISTINCT serialtarjeta) FILTER (day - fecha_evento BETWEEN 0 AND 29)
        FROM (SELECT *, DATE '2022-01-01' + unnest(range(90))::INT AS day FROM travels) GROUP BY ALL
    """
    approx_rows = sorted(
        collect_rows(queries.approx_rolling_active_cards(spark, data_dir))
    )
    exact_rows = sorted(fetch_sql_rows(sql, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert_close_counts(
        pair
        for approx, exact in zip(approx_rows, exact_rows)
        for pair in zip(approx[2:], exact[2:])
    )


def test_spend_quantiles(spark, data_dir):
    sql = """
        SELECT fecha_evento, list(spend ORDER BY spend)
        FROM (
            SELECT fecha_evento, serialtarjeta, sum(montoevento) AS spend FROM silver_events
            WHERE tipoevento = 4 AND (serialtarjeta || fecha_evento || montoevento) IS NOT NULL GROUP BY ALL
        )
        GROUP BY ALL
    """
    spends_by_day = dict(fetch_sql_rows(sql, data_dir))
    approx_rows = collect_rows(queries.approx_spend_quantiles(spark, data_dir))
    assert sorted(row[0] for row in approx_rows) == sorted(spends_by_day)
    for day, card_count, *estimates in approx_rows:
        assert card_count == len(spends_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.001) * card_count), 1)
            max_rank = ceil((quantile + 0.001) * card_count)
            assert estimate in spends_by_day[day][min_rank - 1 : max_rank]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_heavy_keys(spark, configure, data_dir, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    sql = """
        SELECT (name, value), count(*) FROM (UNPIVOT silver_events ON serialtarjeta, idsam, idrutaestacion) GROUP BY ALL
    """
    exact_counts, [(total_rows,)] = dict(fetch_sql_rows(sql, data_dir)), fetch_sql_rows(
        "SELECT count(*) FROM silver_events", data_dir
    )
    approx_counts = {
        (column, value): count
        for column, value, count in collect_rows(
            queries.approx_heavy_keys(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= approx_counts.keys()
    for key, count in approx_counts.items():
        assert abs(count - exact_counts[key]) <= 0.005 * total_rows <= exact_counts[key]
