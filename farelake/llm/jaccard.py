"""Exact Jaccard similarity self-join over the word shingles of documents.

Documents with identical shingle sets are represented by the one with the smallest id. A lossless prefix filter
groups representatives into candidate cells, and large cells are split into tiles. Within each tile, an R-tree of
count vectors generates candidate pairs, which are then verified against the full sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelake.llm.broadcasts import filter_by_doc_ids
from farelake.llm.count_tree import CountTree, count_vectors, meets_threshold
from farelake.llm.prefix_filter import build_candidate_cells, sketch_sets
from farelake.llm.shingles import ShingleSets
from farelake.llm.texts import arrow_schema, select_text_rows
from farelake.operators.components import connected_components
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet, repartition_for_fanout

# Per-document overhead added to the shingle count when sizing tiles, which also bounds the rows per tile.
_ROW_WEIGHT = 100

_EDGE_SCHEMA = "doc_a long, doc_b long, similarity double"


class JaccardJoin:
    """Finds documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than ``width`` words has
    one shingle; a null or blank text has none and never matches. Rows sharing an id form one document with multiple
    texts. A row with a null id is grouped with its exact duplicates, if any, but creates no edges. Other columns
    are ignored. Each tile holds at most two chunks of about ``chunk_shingles`` shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        chunk_shingles: int = 250_000,
    ):
        if width < 1 or not 0.5 <= threshold <= 1:
            raise ValueError("width must be positive, and threshold between 0.5 and 1")
        self._width = width
        self._chunk_shingles = chunk_shingles
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        text_df = select_text_rows(docs)
        self._rows, self._sets = sketch_sets(text_df, width, self._threshold)

        members_df = checkpoint_to_parquet(build_candidate_cells(self._sets))
        cell_sizes_df = members_df.groupBy("cell").agg(
            count("*").alias("members"), self._chunks(lit(True)).alias("chunks")
        )
        self._cells = checkpoint_to_parquet(
            lookup_join(
                members_df,
                cell_sizes_df.filter("members > 1").drop("members"),
                ["cell"],
            )
        )
        self._candidates = checkpoint_to_parquet(
            filter_by_doc_ids(text_df, self._cells).distinct()
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the shingle set's ``representative`` for each input row."""
        representatives_df = self._sets.select(
            "digest", col("doc_id").alias("representative")
        )
        joined_df = lookup_join(self._rows, representatives_df, ["digest"], "left")
        return joined_df.select(
            "doc_id",
            "n_shingles",
            coalesce("representative", "doc_id").alias("representative"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``doc_a`` < ``doc_b``, with their ``similarity``."""
        edges_df = self._search(
            self._tiles(self._cells.withColumn("is_settled", lit(False))),
            spanning=False,
        )
        return edges_df.groupBy("doc_a", "doc_b").agg(
            F.max("similarity").alias("similarity")
        )

    def classes(self) -> DataFrame:
        """Return ``membership`` plus ``component_id``, the smallest id in each row's connected component.

        Documents already known to be connected are not compared again. Large cells get a first pass over a ring
        of tiles, after which each cell's largest component is compared only with the cell's remaining documents.
        The cost of a near-duplicate cluster is therefore linear in its size rather than quadratic.
        """
        cells_df = self._cells.withColumn("is_settled", lit(False))
        edge_dfs = []
        if not (large_cells_df := self._cells.filter("chunks > 2")).isEmpty():
            edge_dfs.append(
                checkpoint_to_parquet(
                    self._search(_build_ring_tiles(large_cells_df), spanning=True)
                )
            )
            cells_df = checkpoint_to_parquet(
                _mark_largest_components(
                    self._cells, _label_components(edge_dfs, "doc_id")
                )
            )
        edge_dfs.append(self._search(self._tiles(cells_df), spanning=True))
        return lookup_join(
            self.membership(),
            _label_components(edge_dfs, "representative"),
            ["representative"],
            "left",
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative").alias("component_id"),
            "representative",
        )

    def _chunks(self, condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + _ROW_WEIGHT).otherwise(0)
        return ceil(F.sum(weight) / self._chunk_shingles)

    def _tiles(self, cells_df: DataFrame) -> DataFrame:
        """Pair each chunk of documents not flagged ``is_settled`` with itself and every other chunk in its cell."""
        is_settled, num_unsettled_chunks, chunk, other_chunk = map(
            col, ("is_settled", "loose", "chunk", "other")
        )
        chunk_counts = [
            self._chunks(~is_settled).alias("loose"),
            self._chunks(is_settled).alias("settled"),
        ]
        num_paired_chunks = num_unsettled_chunks + when(is_settled, 0).otherwise(
            col("settled")
        )
        chunk_pairs_df = lookup_join(
            cells_df,
            cells_df.groupBy("cell")
            .agg(*chunk_counts)
            .filter(num_unsettled_chunks > 0),
            ["cell"],
        ).select(
            "cell",
            "doc_id",
            when(is_settled, num_unsettled_chunks + _chunk_id("settled"))
            .otherwise(_chunk_id("loose"))
            .alias("chunk"),
            explode(sequence(lit(0), num_paired_chunks - 1)).alias("other"),
        )
        tile_key = struct(
            "cell", least(chunk, other_chunk), greatest(chunk, other_chunk)
        ).alias("tile")
        return chunk_pairs_df.select(
            tile_key,
            "doc_id",
            (chunk <= other_chunk).alias("is_probe"),
            (chunk >= other_chunk).alias("is_indexed"),
        )

    def _search(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        width = self._width
        threshold = self._threshold
        schema = arrow_schema(_EDGE_SCHEMA)

        def find_edges(tile: pa.Table) -> pa.Table:
            return pa.table(
                _search_tile(tile, width, threshold, spanning), schema=schema
            )

        return (
            repartition_for_fanout(tiles_df.join(self._candidates, "doc_id"), "tile")
            .groupBy("tile")
            .applyInArrow(find_edges, _EDGE_SCHEMA)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with null ids are always kept.
    """
    components_df = JaccardJoin(docs, width, threshold).classes()
    id_stats_df = components_df.groupBy("doc_id").agg(
        expr("min(component_id) = doc_id AS stays"), count("*").alias("rows")
    )
    duplicate_ids_df = checkpoint_to_parquet(
        id_stats_df.filter("NOT stays OR rows > 1")
    )
    keyed_df = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    deduped_df = keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
    if not (tied_ids_df := duplicate_ids_df.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(col("document.text").asc_nulls_last())
        )
        first_rows_df = (
            keyed_df.join(tied_ids_df, "doc_id", "left_semi")
            .withColumn("turn", row_number)
            .filter("turn = 1")
        )
        deduped_df = deduped_df.unionByName(first_rows_df.drop("turn"))
    return deduped_df.select("document.*")


def _chunk_id(num_chunks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_chunks_col)


def _label_components(edge_dfs: list[DataFrame], node_col: str) -> DataFrame:
    edges_df = reduce(DataFrame.union, edge_dfs).select("doc_a", "doc_b")
    return connected_components(edges_df).select(
        col("node").alias(node_col), "component"
    )


def _build_ring_tiles(cells_df: DataFrame) -> DataFrame:
    """Assign each document to its largest cell and pair adjacent chunks in a ring so edges can connect them all."""
    largest_cells_df = (
        cells_df.groupBy("doc_id")
        .agg(F.max(struct("chunks", "cell")).alias("home"))
        .select("doc_id", "home.*")
    )
    tile_numbers = explode(
        array(_chunk_id("chunks"), (_chunk_id("chunks") + 1) % col("chunks"))
    )
    return largest_cells_df.withColumn("number", tile_numbers).selectExpr(
        "struct(cell, number) AS tile",
        "doc_id",
        "true AS is_probe",
        "true AS is_indexed",
    )


def _mark_largest_components(
    cells_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Flag the documents in each cell's largest connected component as ``is_settled``."""
    labelled_df = cells_df.join(components_df, "doc_id", "left")
    sizes_df = (
        labelled_df.dropna(subset="component").groupBy("cell", "component").count()
    )
    largest_df = sizes_df.groupBy("cell").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    is_settled = coalesce(col("component") == col("largest"), lit(False))
    return lookup_join(labelled_df, largest_df, ["cell"], "left").select(
        *cells_df.columns, is_settled.alias("is_settled")
    )


def _search_tile(
    tile: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> list[np.ndarray]:
    """Return the edges between a tile's probe and indexed rows, or only a spanning forest if ``spanning`` is set."""
    tile = tile.sort_by("doc_id")
    ids, is_probe, is_indexed = (
        tile[name].to_numpy() for name in ("doc_id", "is_probe", "is_indexed")
    )
    sets = ShingleSets.of(tile["text"].combine_chunks(), width)
    points = count_vectors(sets)
    sizes = sets.sizes
    rows = np.arange(len(tile))
    tree = CountTree(points, rows[is_indexed & (sizes > 0)])
    components = rows.copy()
    edges = [(ids[:0], ids[:0], np.empty(0))]
    for row in rows[is_probe & (sizes > 0)]:
        is_eligible = (ids > ids[row] if is_indexed[row] else ids != ids[row]) & (
            components != components[row]
        )
        if not is_eligible.any() or not len(
            candidates := tree.search(points[row], threshold, is_eligible)
        ):
            continue
        overlaps = sets.overlaps(row, candidates)
        matches = np.flatnonzero(
            meets_threshold(overlaps, sizes[row], sizes[candidates], threshold)
        )
        if spanning and len(matches):
            matched_components, first_idx = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)], matches = (
                components[row],
                matches[first_idx],
            )
        candidates = candidates[matches]
        overlaps = overlaps[matches]
        similarities = overlaps / (sizes[row] + sizes[candidates] - overlaps)
        edges.append(
            (
                np.minimum(ids[row], ids[candidates]),
                np.maximum(ids[row], ids[candidates]),
                similarities,
            )
        )
    return [np.concatenate(column) for column in zip(*edges)]
