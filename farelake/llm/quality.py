"""Document quality scoring with ordinal regression on hashed text features.

The model is trained and calibrated on a bounded sample of the rated documents. Scoring is a column expression that
runs in the scan stage and requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from farelake.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    flatten_bytes,
    list_array,
    bounds_to_row_indices,
    concat_ranges,
    run_starts,
)
from farelake.llm.ordinal import OrdinalModel, SparseRows, calibrate, fit_ordinal
from farelake.llm.texts import (
    TokenizedTexts,
    make_arrow_udf,
    map_arrow_batches,
    hash_strings,
    select_text_rows,
    text_or_empty,
)
from farelake.session import checkpoint_to_parquet

FEATURE_BITS = 20

# Word shapes preserve punctuation and map other bytes to a character class: lowercase, uppercase or digit.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_TO_SHAPE[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_TO_SHAPE[[*string.digits.encode()]] = ord("0")

# Prefix length used to approximate a word's stem, so the model generalizes to unseen inflections.
_STEM_BYTES = 4

# The prior standard deviation of a weight, per unit of its feature's log-count ratio.
_PRIOR_STD = 10

# The log-likelihood ratio that about one feature in 5,000 reaches by chance, and the fraction of the prior
# standard deviation retained by features far below it.
_EVIDENCE_NOISE_FLOOR = 7
_MIN_PRIOR_FRACTION = 0.05

# Feature index for a word that repeats the previous word.
_REPEATED_WORD_FEATURE = 0

# The next indices are repetition bins: one is set to this value per eighth of a text made of repeated word trigrams.
_REPETITION_BINS = 8
_REPETITION_FEATURE_VALUE = 0.5


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Map the 0/1 flags ``quality`` and ``toxic`` to a ``grade``: 0 for junk, 1 for toxic prose, 2 for clean prose.

    The grade is null if a flag needed to determine it is null.
    """
    is_prose = col("quality").cast("boolean")
    is_toxic = col("toxic").cast("boolean")
    grade = (
        when(~is_prose, 0).when(is_prose & is_toxic, 1).when(is_prose & ~is_toxic, 2)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_values: int = 8_000_000,
    steps: int = 150,
) -> OrdinalModel:
    """Train a model on ``ratings``, which has a ``doc_id`` and a numeric ``grade`` column.

    Rated documents are sampled in order of their id hash, up to ``max_examples`` documents and ``max_values``
    non-zero features in total. Features are extracted from the full text. Ratings with a null or no matching
    document are ignored. Duplicate ids count once, and a document with several ratings gets the lowest grade.
    """
    labels = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    texts = select_text_rows(docs)
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    schema = "doc_id long, grade double, columns array<int>, values array<float>"
    examples = map_arrow_batches(
        texts.join(broadcast(sampled_labels), "doc_id"), _example_columns, schema
    )
    examples = checkpoint_to_parquet(
        examples.groupBy("doc_id", "grade").agg(
            F.max(struct("columns", "values")).alias("x")
        )
    )

    sizes = (
        examples.select("doc_id", size("x.columns").alias("size"))
        .orderBy(*sort_keys)
        .limit(max_examples)
        .toArrow()
    )
    n_within_budget = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_values, "right")
    )
    train_ids = docs.sparkSession.createDataFrame(
        sizes.select(["doc_id"])[:n_within_budget]
    )
    features, grades = _collect_examples(
        examples.join(broadcast(train_ids), "doc_id")
        .orderBy("doc_id")
        .select("grade", "x.*")
    )
    prior_stds = _compute_prior_stds(features, grades)
    return calibrate(
        fit_ordinal(features, grades, prior_stds, steps), features, grades, prior_stds
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` (of grade >= ``min_grade``) and ``keep`` per row.

    ``keep`` is true if the tail probability is at least ``min_probability``. Null or blank text gets the lowest
    grade with probability 1. A model trained on one grade always predicts it; one trained on no data returns null
    scores and keeps every row. Duplicate rows and null ids pass through, and other columns are ignored.
    """
    graded = (
        select_text_rows(docs)
        .select("doc_id", _predict_grades(model, min_grade).alias("figures"))
        .select("doc_id", "figures.*")
    )
    return graded.withColumn(
        "keep", _meets_min_probability(col("tail_probability"), min_probability)
    )


def select_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` flags as ``keep``, preserving all columns."""
    return docs.filter(
        _meets_min_probability(
            _predict_grades(model, min_grade)["tail_probability"], min_probability
        )
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract spelling, stem, shape and repeated-word features, as square roots of their frequency per word.

    Phrase repetition features are added because word-level features cannot detect a text that repeats one line.
    """
    words = TokenizedTexts.of(texts)
    row_bits = bounds_to_row_indices(words.bounds) << FEATURE_BITS
    feature_ids = [
        (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        for hashes in _hash_word_features(words.distinct)
    ]
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (row_bits[1:] == row_bits[:-1])
    repetition_keys = _repetition_features(words)
    keys = np.concatenate(
        [
            *(row_bits | ids[words.codes] for ids in feature_ids),
            row_bits[1:][is_repeat] | _REPEATED_WORD_FEATURE,
            repetition_keys,
        ]
    )
    keys.sort()
    starts = run_starts(keys)
    rows, columns = np.divmod(keys[starts], 1 << FEATURE_BITS)
    values = np.sqrt(
        np.diff(starts, append=len(keys)) / words.lengths[rows], dtype=np.float32
    )
    values[np.searchsorted(keys[starts], repetition_keys)] = _REPETITION_FEATURE_VALUE
    return SparseRows(columns, values, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _repetition_features(words: TokenizedTexts) -> np.ndarray:
    """Return the active repetition bins as packed keys: row index in the high bits, feature index in the low bits."""
    rows = bounds_to_row_indices(words.bounds)
    hashes = words.hashes()
    trigrams = combine_hashes(
        combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
    ) >> np.uint64(32)
    trigrams = np.sort(
        (rows[2:] << 32 | trigrams.astype(np.int64))[rows[2:] == rows[:-2]]
    )
    repeat_counts = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 32, minlength=len(words.lengths)
    )
    n_bins = _REPETITION_BINS * repeat_counts // np.maximum(words.lengths, 1)
    return concat_ranges(
        (np.arange(len(n_bins)) << FEATURE_BITS) + _REPEATED_WORD_FEATURE + 1, n_bins
    )


def _hash_word_features(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashes of each word's shape, spelling and stem. The last two ignore case and surrounding punctuation."""
    data, bounds = flatten_bytes(words)
    first, middle, last = (
        _BYTE_TO_SHAPE[data[pos]]
        for pos in (bounds[:-1], (bounds[:-1] + bounds[1:]) // 2, bounds[1:] - 1)
    )
    yield combine_hashes(combine_hashes(first, middle), last)

    normalized = pc.ascii_trim(pc.ascii_lower(words), string.punctuation)
    yield hash_strings(normalized)

    data, bounds = flatten_bytes(normalized)
    data, stem_hashes = np.append(data, np.uint8(0)), np.ones(
        len(normalized), np.uint64
    )
    for offset in range(_STEM_BYTES):
        pos = bounds[:-1] + offset
        stem_hashes = combine_hashes(
            stem_hashes, data[np.where(pos < bounds[1:], pos, -1)]
        )
    yield stem_hashes


def _example_columns(part: pa.RecordBatch) -> list:
    features = extract_hashed_features(part["text"])
    feature_arrays = [
        list_array(column, features.bounds)
        for column in (features.columns.astype(np.int32), features.values)
    ]
    return [part["doc_id"], part["grade"], *feature_arrays]


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the examples into NumPy arrays so the Arrow table can be released before training."""
    table = examples.toArrow()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    bounds = lengths_to_bounds(pc.list_value_length(table["columns"]).to_numpy())
    return SparseRows(columns, values, bounds), table["grade"].to_numpy().copy()


def _compute_prior_stds(features: SparseRows, grades: np.ndarray) -> np.ndarray:
    """Compute prior standard deviations that grow with how well a feature separates a grade from higher ones.

    Uses the log-count ratio of Wang and Manning, "Baselines and Bigrams" (2012), shrunk unless the log-likelihood
    ratio of Dunning (1993) is significant. This lets a few informative words outweigh the many rare ones even
    when ratings are scarce. Features that occur in only one document get zero weight.
    """
    n_features = 1 << FEATURE_BITS
    binary_features = replace(
        features, values=np.broadcast_to(1.0, features.values.shape)
    )
    doc_freqs = binary_features.transposed_times(np.ones(len(grades)), n_features)
    prior_stds = np.zeros(n_features)
    active_ids = np.flatnonzero(doc_freqs > 1)
    higher_counts = doc_freqs[active_ids]
    for grade in np.unique(grades)[:-1]:
        grade_counts = binary_features.transposed_times(grades == grade, n_features)[
            active_ids
        ]
        totals, higher_counts = (
            np.maximum(higher_counts, 1),
            higher_counts - grade_counts,
        )
        base_rate = (grade_counts.sum() + 1) / (
            grade_counts.sum() + higher_counts.sum() + 2
        )
        groups = [(grade_counts, base_rate), (higher_counts, 1 - base_rate)]
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / (totals * rate))
            for count, rate in groups
        )
        shrinkage = _MIN_PRIOR_FRACTION + 1 / (
            1 + np.exp(_EVIDENCE_NOISE_FLOOR - log_likelihood_ratio)
        )
        log_count_ratio = np.abs(
            np.log(
                (grade_counts / base_rate + 1) / (higher_counts / (1 - base_rate) + 1)
            )
        )
        prior_stds[active_ids] = np.maximum(
            prior_stds[active_ids], _PRIOR_STD * shrinkage * log_count_ratio
        )
    return prior_stds


def _predict_grades(model: OrdinalModel, min_grade: float) -> Column:
    field_names = ["expected_grade", "tail_probability"]
    return_type = f"struct<{', '.join(f'{name}: double' for name in field_names)}>"
    if not len(model.grades):
        return lit(None).cast(return_type)

    def predict_batch(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts)
        probs = model.probabilities(features)
        probs[np.diff(features.bounds) == 0] = model.grades == model.grades[0]
        predictions = [
            (probs * model.grades).sum(axis=1),
            probs[:, model.grades >= min_grade].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(predictions, field_names)

    return make_arrow_udf(predict_batch, return_type)(text_or_empty())


def _meets_min_probability(probability: Column, min_probability: float) -> Column:
    return coalesce(probability >= min_probability, lit(True))
