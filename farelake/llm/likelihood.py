"""Document scoring by marginal likelihood under a unigram subword model.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices and its probability is the
product of its word probabilities. Each distinct word is therefore scored once. A bounded number of frequent words
are broadcast to avoid shuffling them, and the rest are joined so that every word is covered.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    sign,
)

from farelake.llm.arrays import list_array, row_sums
from farelake.llm.broadcasts import select_most_frequent
from farelake.llm.lattice import Lattice, SubwordModel
from farelake.llm.texts import (
    SLICE_BYTES,
    TokenizedTexts,
    map_arrow_batches,
    select_text_rows,
)
from farelake.session import checkpoint_to_parquet, repartition_for_fanout

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as rows.
_BROADCAST_WORD_BYTES = 48

# Keep batches small: a lattice uses on the order of a hundred bytes of memory per input byte.
_LATTICE_BYTES = 256 << 10

_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    model: SubwordModel,
    held_out: Column | None = None,
    em_iterations: int = 2,
    max_broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Score each row's full text, lowercasing ASCII letters. Tokens are its words plus one end-of-text (EOS) token.

    The vocabulary of ``model`` is fixed. Its scores are fitted to the rows that are not ``held_out`` with
    ``em_iterations`` rounds of expectation-maximization, or used unchanged if that is 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. ``score`` is the text's log10 probability, marginalized over all segmentations.
    ``base_score`` is a baseline: the log10 probability under a word-level unigram model with add-0.5 smoothing.

    Null or blank text has only the EOS token. Rows where ``held_out`` is null are used for training. Duplicate
    rows are counted and returned once per occurrence. Other columns are ignored.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    text_df = select_text_rows(docs, is_held_out.alias("held_out"))
    batch_counts_df = map_arrow_batches(
        text_df, _count_words, "text string, seen long, trained long", 2 * SLICE_BYTES
    )
    words_df = checkpoint_to_parquet(
        batch_counts_df.groupBy("text").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
    )

    eos_count = text_df.filter(~col("held_out")).count()
    train_words_df = words_df.filter("trained > 0")
    vocab_size, word_count = train_words_df.agg(count("*"), F.sum("trained")).first()
    train_tokens = (word_count or 0) + eos_count
    smoothed_total = train_tokens + 0.5 * (vocab_size + (eos_count > 0) + 1)
    for _ in range(em_iterations if eos_count else 0):
        model = _run_em_step(model, train_words_df, eos_count)

    base_score = log10((col("trained") + 0.5) / smoothed_total)
    word_scores_df = _score_words(model, words_df).withColumns(
        {"n_known": sign("trained"), "base_score": base_score}
    )
    doc_totals_df = _sum_by_document(
        text_df, checkpoint_to_parquet(word_scores_df), max_broadcast_words
    )
    return doc_totals_df.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(eos_count > 0)).cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((eos_count + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        (col("score") + float(model.scores[-1]) / math.log(10)).alias("score"),
    )


def _count_words(part: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(part["text"], lower=True)
    is_train = np.repeat(
        ~part["held_out"].to_numpy(zero_copy_only=False), words.lengths
    )
    counts = [
        np.bincount(codes, minlength=len(words.distinct))
        for codes in (words.codes, words.codes[is_train])
    ]
    return [words.distinct, *counts]


def _run_em_step(
    model: SubwordModel, words_df: DataFrame, eos_count: int
) -> SubwordModel:
    """Run one expectation-maximization iteration, collecting only one count per piece to the driver."""

    def compute_expected_counts(part: pa.RecordBatch) -> list:
        piece_counts = Lattice(model, part["text"]).expected_counts(
            part["trained"].to_numpy()
        )
        return [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]]

    batch_counts_df = map_arrow_batches(
        repartition_for_fanout(words_df, "text"),
        compute_expected_counts,
        "piece long, uses double",
        _LATTICE_BYTES,
    )
    totals = batch_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(model.scores))
    counts[totals["piece"].to_numpy()], counts[-1] = (
        totals["uses"].to_numpy(),
        eos_count,
    )
    return model.updated(counts)


def _score_words(model: SubwordModel, words_df: DataFrame) -> DataFrame:
    def score_batch(part: pa.RecordBatch) -> list:
        return [
            *part.columns,
            Lattice(model, part["text"]).log_marginals() / math.log(10),
        ]

    schema = "text string, seen long, trained long, score double"
    return map_arrow_batches(
        repartition_for_fanout(words_df, "text"), score_batch, schema, _LATTICE_BYTES
    )


def _sum_by_document(
    text_df: DataFrame, word_scores_df: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Sum the per-word metrics for each input row."""
    short_words_df = word_scores_df.filter(
        octet_length("text") <= _BROADCAST_WORD_BYTES
    )
    lookup_table = (
        select_most_frequent(short_words_df, "seen", max_broadcast_words)
        .select("text", *_SUM_COLUMNS)
        .toArrow()
    )
    metrics = [np.append(lookup_table[name].to_numpy(), 0.0) for name in _SUM_COLUMNS]
    broadcast_lookup = text_df.sparkSession.sparkContext.broadcast(
        (lookup_table["text"].combine_chunks(), metrics)
    )

    def sum_frequent_words(part: pa.RecordBatch) -> list:
        frequent_words, metric_columns = broadcast_lookup.value
        words = TokenizedTexts.of(part["text"], lower=True)
        lookup_idx = (
            pc.index_in(words.distinct, frequent_words)
            .fill_null(len(frequent_words))
            .to_numpy()[words.codes]
        )
        rare_idx = np.flatnonzero(lookup_idx == len(frequent_words))
        rare_words = list_array(
            words.distinct.take(words.codes[rare_idx]),
            np.searchsorted(rare_idx, words.bounds),
        )
        sums = [row_sums(column[lookup_idx], words.bounds) for column in metric_columns]
        return [part["doc_id"], part["held_out"], words.lengths, *sums, rare_words]

    metrics_schema = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partial_sums_df = map_arrow_batches(
        text_df,
        sum_frequent_words,
        f"doc_id long, held_out boolean, n_words long, {metrics_schema}, rare array<string>",
    )
    partial_sums_df = checkpoint_to_parquet(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_words_df = partial_sums_df.select("row", explode("rare").alias("text")).join(
        word_scores_df, "text"
    )
    rare_sums_df = rare_words_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _SUM_COLUMNS
    }
    return partial_sums_df.join(rare_sums_df, "row", "left").withColumns(totals)
