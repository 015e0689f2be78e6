"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# The operators' intermediate and output column names, used to test for name collisions.
CLASHING_COLUMNS = (
    "anchor cell component_id document end figures folded grade held_out keep kept n_tokens pieces position positions "
    "queries rank row score secrets shard size spans start stretch target text_hash ticket token_ids turn weight width"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "  ÉCOLE École école　中文 😀\x00\x1c end\n"),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9006, "another text under the same id"),
    (None, "a row without an id"),
    (-(2**62) - 1, "the least id of all"),
    (2**62 + 1, "the greatest id of all"),
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER_CASE) if lower else text
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 2000
) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    return [
        f"w{int(vocabulary ** rng.random())}{rng.choice(['', '', 'é', 'X'])}"
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text of a given quality grade: junk (0), prose with placeholder insults (1) or clean prose (2)."""
    words = generate_words(rng, rng.randrange(40, 200))
    if grade == 0:
        words = rng.choice(
            [[f"{word.upper()}!!" for word in words], [words[0]] * len(words)]
        )
    if grade == 1:
        words[::20] = [f"grump{rng.randrange(1000)}" for _ in words[::20]]
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, with ``CLASHING_COLUMNS`` added."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))
