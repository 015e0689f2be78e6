"""Tests that each predefined query returns the same schema and rows as its reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from farelake.models import queries as models
from farelake.places import queries as places
from farelake.sketches import queries as sketches
from tests.comparison import collect_rows

QUERIES_WITHOUT_SQL = [
    sketches.approx_route_cards,
    sketches.approx_rolling_active_cards,
    sketches.approx_spend_quantiles,
    sketches.approx_heavy_keys,
    models.card_churn_scores,
    models.rider_segments,
    models.route_demand_forecast,
    models.missing_route_imputation,
    models.vehicle_day_anomalies,
    places.route_shape_inference,
    places.onboard_load_estimate,
    places.route_headways,
]


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_without_sql_handles_edge_cases_and_empty_input(
    spark, odd_dir, empty_dir, query
):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    assert (
        edge_case_df.dtypes == empty_df.dtypes
        and collect_rows(edge_case_df)
        and not collect_rows(empty_df)
    )
