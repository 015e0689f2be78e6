"""Queries that run each operator on an exported corpus with production settings.

The corpus is a directory with ``documents``, ``labels`` and ``embeddings`` Parquet tables. When an operator
returns text or token ids, the query reports their SHA-256 digests, which are used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from farelake.llm import recipe
from farelake.llm.bpe import round_trip_documents
from farelake.llm.curriculum import plan_mix, build_ramp_schedule
from farelake.llm.jaccard import JaccardJoin
from farelake.llm.lattice import SubwordModel
from farelake.llm.likelihood import score_likelihood
from farelake.llm.nearest import nearest_neighbours
from farelake.llm.quality import grade_documents, ratings_from_flags, train_grader
from farelake.llm.recipe import read_corpus_table
from farelake.llm.search import SearchIndex
from farelake.llm.secret_scan import BASE_RULES, find_secrets
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.llm.suffix_dedup import remove_repeated_bytes


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and summarize each result."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=50
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 200 or more bytes that are duplicated in the corpus, and summarize each result."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using five-word shingles and a Jaccard threshold of 0.8."""
    clusters = JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()
    return clusters.select("doc_id", "n_shingles", "component_id")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits, including self-matches, using every 50th document's full text as a query."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return SearchIndex(docs).search(docs.filter("doc_id % 50 = 0"), k=10)


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, ordered by first position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        build_ramp_schedule(docs, recipe.SOURCE_WEIGHTS),
        recipe.MIX_BUDGET,
        recipe.MAX_EPOCHS,
    )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenized = round_trip_documents(docs, recipe.tokenizer_file(recipe.BPE_FILE))
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return tokenized.select("doc_id", "n_tokens", *digests)


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a subword model trained on 80% of the documents."""
    model = SubwordModel.from_sentencepiece(
        recipe.tokenizer_file(recipe.SUBWORD_FILE), ranked=True
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_likelihood(
        read_corpus_table(spark, data_dir, "documents"), model, is_held_out
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def ordinal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is at least 50% likely to be clean prose."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_grader(
        docs, ratings_from_flags(read_corpus_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, recipe.CLEAN_GRADE)
