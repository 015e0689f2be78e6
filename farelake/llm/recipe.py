"""Inputs and production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The grade that ``ratings_from_flags`` assigns to prose that is neither junk nor toxic.
CLEAN_GRADE = 2

# Weights are assigned to sources round-robin. The mix is 1.5x the corpus size and uses each document at most twice.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

BPE_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from an exported corpus without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
