"""End-to-end tests for the corpus pipeline. All low-quality text, toxic text and credentials are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm.recipe import BPE_FILE, tokenizer_file
from farelake.session import checkpoint_to_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_graded_text


def write_dataset(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def collect_stage_results(spark, data_dir: str, stages) -> dict[str, list]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in stages:
        assert docs.dtypes == input_dtypes
        docs = stage(spark, docs, data_dir)
        results[name], docs = docs.collect(), checkpoint_to_parquet(docs)
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    texts = {doc_id: generate_graded_text(rng, doc_id % 3) for doc_id in range(330)}
    texts |= {
        1000: texts[302],
        1001: f"{texts[302]} w1",
        1002: f"{generate_graded_text(rng, 2)} password = made-up-value",
    }
    rows = [(doc_id, text, f"source {doc_id % 4}") for doc_id, text in texts.items()]
    labels = [
        (doc_id, int(doc_id % 3 > 0), int(doc_id % 3 == 1)) for doc_id in range(300)
    ]
    results = collect_stage_results(
        spark,
        write_dataset(spark, tmp_path, rows + EDGE_CASE_ROWS[:3], labels),
        corpus_pipeline.STAGES,
    )
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids_by_stage["quality"] == [*range(2, 330, 3), 1000, 1001, 1002]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secrets"]
        == [*range(2, 330, 3), 1002]
    )
    redacted_rows = [row for row in results["secrets"] if row.text != texts[row.doc_id]]
    assert [
        (row.doc_id, row.text[-9:], row.n_chars - len(row.text))
        for row in redacted_rows
    ] == [(1002, " [SECRET]", 0)]

    word_counts = {
        name: sum(len(row.text.split()) for row in results[name])
        for name in ("secrets", "mix")
    }
    assert word_counts["mix"] == pytest.approx(1.5 * word_counts["secrets"], rel=0.03)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    sorted_rows = sorted(results["tokens"], key=lambda row: row.mix_order)
    decoded = [
        reference_tokenizer.decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for row in sorted_rows
        if row.round_trips
    ]
    assert decoded == [row.text for row in results["mix"]]


def test_stages_after_quality_filter_handle_edge_case_rows(spark, tmp_path):
    results = collect_stage_results(
        spark,
        write_dataset(spark, tmp_path, EDGE_CASE_ROWS, []),
        corpus_pipeline.STAGES[1:],
    )
    assert (
        len(results["near_duplicates"])
        == len(results["secrets"])
        == len(EDGE_CASE_ROWS) - 2
    )
    assert (
        len(results["mix"])
        == sum(row.round_trips and row.n_tokens > 0 for row in results["tokens"])
        > 0
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [])).collect()
        == []
    )
