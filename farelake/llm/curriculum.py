"""Curriculum-based data mixing using only built-in DataFrame functions.

A schedule defines each source's weight as a piecewise linear function of training progress. The area under that
curve determines the source's share of the run, and its running integral gives the source's cumulative word
demand. Each document is scheduled at the point where that demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from farelake.llm.texts import WORD_PATTERN, text_or_empty
from farelake.operators.joins import lookup_join
from farelake.session import checkpoint_to_parquet

# Each source's documents are ordered by hash, and the running sum is split across 2^12 buckets so that no
# task sorts an entire source. This value does not affect the result.
_BUCKET_BITS = 12


def build_ramp_schedule(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build a schedule in which sources start with equal weight and ramp linearly to average ``weights``.

    Weights are assigned round-robin to the sources in code-point order, nulls last.
    """
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    mean_weight = lit([float(weight) for weight in weights])[source_idx % len(weights)]
    start_weight = lit(float(min(weights)))
    knots = stack(
        lit(2), lit(0.0), start_weight, lit(1.0), 2 * col("mean") - start_weight
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("mean", mean_weight)
        .select("source", knots.alias("progress", "weight"))
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    carry: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled during a training run.

    ``schedule`` has columns ``source``, ``progress`` (0 to 1) and ``weight``. The run consumes ``budget`` times
    the corpus word count, using each document at most ``max_epochs`` times. A source's shortfall is redistributed
    to the others by weight. Documents are never split, so a source misses its target by at most half a document.

    Returns one row per input row: ``document`` (a struct of the ``carry`` columns), ``size`` in words,
    ``source_size``, the source's ``target``, and ``positions``, the training progress of each sample.
    Null is treated as a regular source. Sources missing from the schedule have target 0, and null or blank texts
    have size 0; neither is sampled. Duplicate rows and rows with null ids count as separate documents. Each
    source is ordered by a hash of ``seed``, id and text, so results are deterministic regardless of partitioning.
    """
    hashed_df = docs.select(
        struct(*(docs[f"`{name}`"] for name in carry)).alias("document"),
        "source",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("ticket"),
    )
    bucket_key = struct("source", shiftrightunsigned("ticket", 64 - _BUCKET_BITS))
    # Cast the bucket key to the exact type read back from Parquet; a join key type mismatch would add a shuffle.
    hashed_df = hashed_df.withColumn(
        "stretch", bucket_key.cast("struct<source: string, number: long>")
    )

    bucket_sizes_df = checkpoint_to_parquet(
        hashed_df.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    source_sizes_df = bucket_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _with_targets(
        lookup_join(source_sizes_df, _integrate_schedule(schedule), ["source"], "left"),
        budget,
        max_epochs,
    )
    offsets_df = bucket_sizes_df.withColumn(
        "offset", _exclusive_running_sum("size", ["source"], ["stretch"])
    ).drop("size")

    # The window and the join use the same key, so the documents are shuffled only once.
    plan_df = hashed_df.withColumn(
        "ahead", _exclusive_running_sum("size", ["stretch"], ["ticket", "size"])
    )
    plan_df = plan_df.join(lookup_join(offsets_df, sources_df, ["source"]), "stretch")
    plan_df = plan_df.withColumn(
        "middle", col("offset") + col("ahead") + col("size") / 2
    )
    midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint <= col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _progress_at(midpoint / col("target") * col("area")),
    )
    return plan_df.select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def mix_documents(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per position in ``plan_mix``, globally sorted into training order."""
    plan_df = plan_mix(docs, schedule, budget, max_epochs, docs.columns, seed)
    samples_df = plan_df.select("document", explode("positions").alias("position"))
    return samples_df.orderBy("position", "document.source", "document.doc_id").select(
        "document.*"
    )


def _exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return the ``area`` under each source's weight curve and the curve's linear segments (``ramps``)."""
    knots_df = schedule.select(
        "source", col("progress").cast("double"), col("weight").cast("double")
    )
    knots_df = knots_df.filter(col("progress").isNotNull() & (col("weight") >= 0))
    window = Window.partitionBy("source").orderBy("progress", "weight")
    length = lead("progress").over(window) - col("progress")
    end_weight = lead("weight").over(window)
    ramps_df = knots_df.withColumns(
        {
            "slope": try_divide(end_weight - col("weight"), length),
            "area": (col("weight") + end_weight) / 2 * length,
        }
    )
    ramps_df = ramps_df.filter("area > 0").withColumn(
        "area_before", _exclusive_running_sum("area", ["source"], ["progress"])
    )
    sorted_ramps = array_sort(
        collect_list(struct("area_before", "progress", "weight", "slope"))
    )
    return ramps_df.groupBy("source").agg(
        F.sum("area").alias("area"), sorted_ramps.alias("ramps")
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget in proportion to area, up to each source's cap (water-filling).

    Sources saturate in ascending order of cap / area. For each source, assuming all earlier ones are saturated
    gives a candidate level in words per unit area, and the true level is the maximum. Expects one row per source.
    """
    sources_df = sources_df.fillna({"area": 0.0}).withColumn(
        "cap", col("source_size") * float(max_epochs)
    )
    saturation_order = [try_divide("cap", "area").asc_nulls_last(), "source"]
    global_window = Window.partitionBy()
    remaining_words = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", [], saturation_order)
    remaining_area = F.sum("area").over(global_window) - _exclusive_running_sum(
        "area", [], saturation_order
    )
    levels_df = sources_df.withColumn(
        "level", when(col("area") > 0, try_divide(remaining_words, remaining_area))
    )
    allocation = coalesce(F.max("level").over(global_window), lit(0.0)) * col("area")
    return levels_df.select(
        "source",
        "source_size",
        "area",
        "ramps",
        least("cap", allocation).alias("target"),
    )


def _progress_at(area: Column) -> Column:
    """Invert the integral: solve ``weight * x + slope * x^2 / 2 = remaining_area`` on the ramp containing ``area``."""
    ramp = element_at(F.filter("ramps", lambda ramp: ramp["area_before"] < area), -1)
    remaining_area = area - ramp["area_before"]
    current_weight = sqrt(
        greatest(ramp["weight"] ** 2 + 2 * ramp["slope"] * remaining_area, lit(0.0))
    )
    return ramp["progress"] + 2 * remaining_area / (ramp["weight"] + current_weight)
