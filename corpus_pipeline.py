"""Pipeline that converts a raw corpus into token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Each result is checkpointed to Parquet, so losing an executor recomputes at most one stage.

All stages except the last preserve their input columns, regardless of name, and empty input gives empty output.
Texts are never truncated. Each stage's docstring describes how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from farelake.llm import recipe
from farelake.llm.bpe import round_trip_documents
from farelake.llm.curriculum import mix_documents, build_ramp_schedule
from farelake.llm.jaccard import drop_near_duplicates
from farelake.llm.quality import ratings_from_flags, select_documents, train_grader
from farelake.llm.secret_scan import redact_secrets
from farelake.session import build_session, checkpoint_to_parquet


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents more likely junk or toxic than clean.

    Null and blank texts count as junk. Rows are scored independently of their ids. With no labels, all rows are kept.
    """
    ratings = ratings_from_flags(recipe.read_corpus_table(spark, sf_dir, "labels"))
    return select_documents(docs, train_grader(docs, ratings), recipe.CLEAN_GRADE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Duplicate ids are reduced to one row. Rows with a null id or no words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and sort the documents into training order.

    Null is treated as a separate source. Texts with no words are dropped; duplicate rows count as separate documents.
    """
    return mix_documents(
        docs,
        build_ramp_schedule(docs, recipe.SOURCE_WEIGHTS),
        recipe.MIX_BUDGET,
        recipe.MAX_EPOCHS,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix into packed ``token_ids`` and flag whether they decode to the original text.

    Spark does not read files in name order, so ``mix_order`` records each row's position in the mix.
    Each input row produces one output row; a null text produces no tokens.
    """
    mix_order = struct(
        regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1)
        .try_cast("int")
        .alias("part"),
        input_file_block_start().alias("offset"),
        monotonically_increasing_id().alias("row"),
    )
    encoded_df = round_trip_documents(
        docs, recipe.tokenizer_file(recipe.BPE_FILE), mix_order.alias("mix_order")
    )
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "decoded = text AS round_trips", "mix_order"
    )


STAGES = [
    ("quality", keep_clean_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's ``documents`` table."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a raw corpus into token ids in training order."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
