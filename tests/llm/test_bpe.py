"""Test BPE encoding against the tokenizers library, and decoding via round trips."""

from __future__ import annotations

import random
from array import array

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from farelake.llm.recipe import BPE_FILE, tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words

FRAGMENTS = [
    *" \n\t'sdé 　\x85\x1c1٣!😀中",
    "re",
    "ll",
    " the",
    "<|endoftext|>",
    "<|",
    "ab" * 20,
    "a" * 33,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_file(BPE_FILE))


def pack_token_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_tokenizer_and_round_trips(library, codec, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        pack_token_ids(library.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


def test_documents_round_trip(spark, library):
    rng = random.Random(8)
    rows = [
        (1, " ".join(generate_words(rng, 60_000))),
        (2, "".join(rng.choices("theing", k=100_000))),
        (3, " " * 5000),
    ]
    rows += EDGE_CASE_ROWS
    encoded = encode_documents(
        create_documents_df(spark, rows), tokenizer_file(BPE_FILE)
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        decode_documents(encoded, tokenizer_file(BPE_FILE)),
        [
            (doc_id, len(ids), pack_token_ids(ids), text)
            for doc_id, ids, text in expected
        ],
    )
    assert_same_rows(
        round_trip_documents(
            create_documents_df(spark, rows), tokenizer_file(BPE_FILE)
        ),
        [
            (doc_id, text, len(ids), pack_token_ids(ids), text)
            for doc_id, ids, text in expected
        ],
    )
    assert (
        encode_documents(
            create_documents_df(spark, []), tokenizer_file(BPE_FILE)
        ).collect()
        == []
    )


def test_decoding_invalid_token_sequences_matches_reference_tokenizer(spark, library):
    sequences = [library.encode("😀").ids[:1], [15496, 99_999, 995], []]
    encoded = spark.createDataFrame(
        [*((pack_token_ids(ids),) for ids in sequences), (None,)], "token_ids binary"
    )
    decoded = decode_documents(encoded, tokenizer_file(BPE_FILE)).collect()
    assert [row.text for row in decoded] == [*map(library.decode, sequences), ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_file("word_bpe_49k.json"))
