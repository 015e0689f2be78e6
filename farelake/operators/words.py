"""Word count, a smoke test that a new cluster can read, shuffle and aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, split

from farelake.sources.dataset import read_table


def count_words(documents: DataFrame, column: str = "text") -> DataFrame:
    """Split text on single spaces and count the occurrences of each token, including empty tokens."""
    words = documents.select(explode(split(column, " ")).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the dataset's documents."""
    return count_words(read_table(spark, data_dir, "documents"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
GROUP BY word
"""
