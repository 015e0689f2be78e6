"""Pairwise membership overlap between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array

# Groups per block of the incidence matrix. Together with the Arrow batch size, this bounds task memory.
_BLOCK_GROUPS = 256


def count_shared_members(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Count the distinct members ``shared`` by each pair ``group_a`` <= ``group_b``; self-pairs give the group size.

    A self-join would emit every pair of groups for every member. Instead, members with the same set
    of groups are pre-aggregated, and each task computes the Gram matrix of its rows of the
    member-by-group incidence matrix, so only one partial count per pair and batch is shuffled.
    Intended for data with far fewer groups than members, such as routes and cards.
    """
    group_set_counts = (
        memberships.groupBy(member_col)
        .agg(sort_array(collect_set(group_col)).alias("groups"))
        .groupBy("groups")
        .count()
    )
    dtype = memberships.schema[group_col].dataType.simpleString()
    partial_counts = group_set_counts.mapInArrow(
        _make_gram_block_mapper(_BLOCK_GROUPS),
        f"group_a {dtype}, group_b {dtype}, shared bigint",
    )
    return partial_counts.groupBy("group_a", "group_b").agg(
        F.sum("shared").alias("shared")
    )


def _make_gram_block_mapper(block_size: int):
    """Return the ``mapInArrow`` function as a closure, so executors do not need this package installed."""

    def compute_gram_blocks(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            flat_groups = batch["groups"].flatten()
            group_ids = flat_groups.unique().sort()
            col_indices = pc.index_in(flat_groups, group_ids).to_numpy()
            row_indices = np.repeat(
                np.arange(batch.num_rows),
                pc.list_value_length(batch["groups"]).to_numpy(),
            )
            member_counts = batch["count"].to_numpy()

            def build_block(start):
                in_block = (start <= col_indices) & (col_indices < start + block_size)
                matrix = np.zeros(
                    (batch.num_rows, min(block_size, len(group_ids) - start))
                )
                matrix[row_indices[in_block], col_indices[in_block] - start] = 1
                return matrix

            for start_a in range(0, len(group_ids), block_size):
                weighted_block = build_block(start_a).T * member_counts
                for start_b in range(start_a, len(group_ids), block_size):
                    counts = np.triu(
                        weighted_block @ build_block(start_b), start_a - start_b
                    )
                    i, j = np.nonzero(counts)
                    arrays = [
                        group_ids.take(i + start_a),
                        group_ids.take(j + start_b),
                        counts[i, j].astype(np.int64),
                    ]
                    yield pa.record_batch(
                        arrays, names=["group_a", "group_b", "shared"]
                    )

    return compute_gram_blocks
