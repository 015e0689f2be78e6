"""Byte-level BPE encoding and decoding, with merges applied through a contiguous rank array.

Encoding and decoding are column expressions that run in the scan stage and need no shuffle. Token ids
are packed as little-endian uint32 values, matching the training file format.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelake.llm.arrays import binary_array, flatten_bytes, concat_ranges
from farelake.llm.merges import MERGED_SENTINEL, MergeTable
from farelake.llm.pre_tokens import PreTokenizer
from farelake.llm.texts import make_arrow_udf, select_text_rows

ID_BYTES = 4


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the ``tokenizers`` library, and the ids
    match that library's output. No special tokens are added, but any that appear literally in the text are
    encoded as their ids. Null or empty text yields no tokens. Duplicate rows and null ids are preserved, and
    other columns are ignored.
    """
    encode_udf = make_arrow_udf(BytePairCodec(tokenizer_file).encode, "binary")
    encoded_df = select_text_rows(docs).select(
        "doc_id", encode_udf("text").alias("token_ids")
    )
    return encoded_df.select("doc_id", _token_count("token_ids"), "token_ids")


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``text`` column by decoding packed ``token_ids``, including special tokens.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = make_arrow_udf(BytePairCodec(tokenizer_file).decode, "string")
    return encoded_df.withColumn("text", decode_udf("token_ids"))


def round_trip_documents(
    docs: DataFrame, tokenizer_file: str, *passthrough_cols: Column
) -> DataFrame:
    """Encode and decode in a single pass so token ids can be validated against the source text.

    Returns ``doc_id``, ``text`` (empty if null), the ``passthrough_cols``, ``n_tokens`` and ``token_ids`` as in
    ``encode_documents``, and the ``decoded`` text.
    """
    codec = BytePairCodec(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    text_df = select_text_rows(docs, *passthrough_cols)
    round_trip_udf = make_arrow_udf(round_trip, "token_ids binary, decoded string")
    return text_df.withColumn("both", round_trip_udf("text")).select(
        *text_df.columns, _token_count("both.token_ids"), "both.*"
    )


def _token_count(token_ids_col: str) -> Column:
    return expr(f"length({token_ids_col}) DIV {ID_BYTES} AS n_tokens")


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, model_options),
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(options):
        raise ValueError(
            "only byte-level BPE without normalizer, prefixes, suffixes or dropout is supported"
        )


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays, loaded from a byte-level tokenizer's JSON file."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_bytes())
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = dict.fromkeys(
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        )
        merge_rows = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merge_rows = np.array(merge_rows, np.int32).reshape(-1, 3)
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        token_to_id = _decode_vocabulary(vocabulary)
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self._specials).items()
        }
        # Out-of-range ids map to a trailing empty entry.
        self._spellings = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._merge_rows)

    @cached_property
    def _cutter(self) -> PreTokenizer:
        return PreTokenizer()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as packed token ids, applying merges once per distinct word."""
        data, offsets = flatten_bytes(texts)
        starts, ends = self._special_spans(data, offsets)
        is_boundary = self._cutter.cuts(data, np.concatenate([offsets, starts, ends]))
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed_ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return binary_array(
            packed_ids, id_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to strings."""
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"packed token ids take {ID_BYTES} bytes each")
        token_ids = np.minimum(data.view("<u4"), len(self._spellings) - 1)
        token_bytes, token_offsets = flatten_bytes(self._spellings.take(token_ids))
        texts = binary_array(token_bytes, token_offsets[offsets // ID_BYTES])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of special tokens in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or b"(?!)"
        )
        text_ranges = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        tokens = self._byte_ids[data]
        self._merges.apply(tokens, offsets)
        for special_token, token_id in self._specials.items():
            if (word_idx := words.index(special_token).as_py()) >= 0:
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = [token_id] + [
                    MERGED_SENTINEL
                ] * (len(special_token) - 1)
        valid_idx = np.flatnonzero(tokens != MERGED_SENTINEL)
        return binary_array(
            tokens[valid_idx].astype("<u4").view(np.uint8),
            np.searchsorted(valid_idx, offsets) * ID_BYTES,
        )


def _decode_vocabulary(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Invert the byte-to-Unicode mapping: visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    return {
        token.translate(unicode_to_byte).encode("latin-1", "replace"): token_id
        for token, token_id in vocabulary.items()
    }
