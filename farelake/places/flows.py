"""Origin-destination flows between grid cells. Riders do not tap out, so the next boarding is used as the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from farelake.events import select_travels
from farelake.functions.geo import unpack_cell
from farelake.operators.neighbours import pair_consecutive_rows
from farelake.operators.pagerank import pagerank
from farelake.places.cells import with_cell
from farelake.session import checkpoint_to_parquet


def extract_cell_moves(
    events: DataFrame, cells_per_degree: int, *, return_home: bool = False
) -> DataFrame:
    """Return ``serialtarjeta`` and the packed ``source`` and ``target`` cell IDs of each same-day move between cells.

    With ``return_home``, also include the move from each day's last boarding back to its first.
    """
    boardings = with_cell(
        select_travels(events, "serialtarjeta", "fechahoraevento"), cells_per_degree
    )
    moves = pair_consecutive_rows(
        boardings.withColumn("day", col("fechahoraevento").cast("date")),
        ["serialtarjeta", "day"],
        ["fechahoraevento", "cell"],
        where=col("cell") != col("previous.cell"),
        cyclic=return_home,
    )
    return moves.selectExpr(
        "serialtarjeta", "previous.cell AS source", "cell AS target"
    )


def trip_matrix(events: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count trips and distinct cards per origin and destination cell."""
    trips = (
        extract_cell_moves(events, cells_per_degree, return_home=True)
        .groupBy("source", "target")
        .agg(count("*").alias("trips"), count_distinct("serialtarjeta").alias("cards"))
    )
    return _with_cell_columns(trips, "trips", "cards")


def balance_moves(
    events: DataFrame, cells_per_degree: int = 100, iterations: int = 10
) -> DataFrame:
    """Scale the observed moves to match total boardings using iterative proportional fitting.

    Each flow is the move count times an origin factor and a destination factor. Fitting alternates between
    the two factor vectors, so the matrix is shuffled once per axis regardless of the number of iterations.
    """
    boardings = checkpoint_to_parquet(
        with_cell(select_travels(events), cells_per_degree).groupBy("cell").count()
    )
    od_matrix = (
        extract_cell_moves(events, cells_per_degree)
        .groupBy("source", "target")
        .agg(count("*").alias("moves"))
    )
    for axis in ("source", "target"):
        od_matrix = od_matrix.join(boardings.toDF(axis, f"{axis}_boardings"), axis)
    od_matrix, weighted_moves = checkpoint_to_parquet(od_matrix), col("moves") * col(
        "factor"
    )

    def fit_marginal(axis: str, scaled_matrix: DataFrame) -> DataFrame:
        """Return the matrix with factors that match the boarding totals on ``axis``, given the other axis's factors."""
        factor = F.max(f"{axis}_boardings") / F.sum(weighted_moves)
        return od_matrix.join(
            scaled_matrix.groupBy(axis).agg(factor.alias("factor")), axis
        )

    scaled_matrix = fit_marginal("source", od_matrix.withColumn("factor", lit(1.0)))
    for _ in range(iterations - 1):
        scaled_matrix = fit_marginal("source", fit_marginal("target", scaled_matrix))
    flow = (
        weighted_moves
        * col("target_boardings")
        / F.sum(weighted_moves).over(Window.partitionBy("target"))
    )
    return _with_cell_columns(scaled_matrix.withColumn("flow", flow), "moves", "flow")


def rank_places(
    events: DataFrame, cells_per_degree: int = 1000, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of every cell in the graph of rider moves."""
    edges = (
        extract_cell_moves(events, cells_per_degree)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges, iterations).select(
        *unpack_cell(col("node"), "cell"), "score"
    )


def _with_cell_columns(od_matrix: DataFrame, *measures: str) -> DataFrame:
    return od_matrix.select(
        *unpack_cell(col("source"), "from"),
        *unpack_cell(col("target"), "to"),
        *measures,
    )
