"""Tests for the trigram-indexed secret scan against a full regex scan. All credentials are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from farelake.llm.trigrams import (
    MATCH_ALL,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import secrets_in
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

# Synthetic credential fragments and near misses.
FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "token",
        "secret",
        "ſecret",
        " = ",
        ":",
        '"',
        "'",
        "short",
    ],
    *[
        "AKIA",
        "MADEUP000000",
        "MADEUP00000",
        "0123456789abcdef",
        "0123456789abcde",
        " ",
        "\n",
        "😀",
        "é",
        "İ",
    ],
    *[
        "made-up-1",
        "token=made-up-value",
        "ghp_" + "Z" * 36,
        "xoxb-made-up-token",
        "db://name:made-up@host",
    ],
    "eyJmade-up-1.eyJmade-up-2.made-up-3",
    "-----BEGIN TEST PRIVATE KEY-----\nMADEUP\n-----END TEST PRIVATE KEY-----",
]


def mask_secrets(text: str | None) -> str | None:
    parts, offset = [], 0
    for span in secrets_in(text):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], "[SECRET]"]
        offset = max(offset, span["end"])
    return text and "".join(parts) + text[offset:]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    return [
        *enumerate([*texts, "".join(texts), "token:secret: made-up-value"]),
        *EDGE_CASE_ROWS,
        (None, texts[0] * 9),
    ]


def test_spans_match_full_scan(spark, rows):
    expected = [(doc_id, secrets_in(text)) for doc_id, text in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_same_rows(find_secrets(create_documents_df(spark, rows)), expected)
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_redaction_masks_merged_spans_and_preserves_other_content(spark, rows):
    docs = create_documents_df(spark, rows)
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(doc_id, mask_secrets(text), "clash") for doc_id, text in rows]
    assert_same_rows(redacted_df.select("doc_id", "text", "secrets"), expected)


def test_rules_without_required_trigrams_fall_back_to_full_scan(spark):
    rules = [SecretRule("digits", r"\d{4}"), SecretRule("java", r"\p{Upper}{3}")]
    assert [build_trigram_query(rule.pattern) for rule in rules] == [MATCH_ALL] * 2
    (row,) = find_secrets(
        create_documents_df(spark, [(1, "PIN 1234")]), rules
    ).collect()
    assert [tuple(span) for span in row.secrets] == [("java", 0, 3), ("digits", 4, 8)]


def test_index_filters_out_texts_missing_required_trigrams(spark):
    query = build_trigram_query(r"(abcd|wxyz)\d+end")
    docs = create_documents_df(
        spark, list(enumerate(["ABCD end", "abcd", "abc end", "end xyz wxy", None]))
    )
    candidates_df = search_postings(
        build_trigram_postings(docs, query.trigrams()), {"rule": query}
    )
    assert_same_rows(candidates_df, [(0, ["rule"]), (3, ["rule"])])


@pytest.mark.parametrize(
    "pattern",
    [
        r"a(bc|d)?ef+g",
        r"(?i)ab[cd]e{2,3}(fgh)*",
        r"(abc)+x|yz.w",
        r"x(ab){2,}[^c]def",
        r"\bkey(s|\d+)_id",
    ],
)
@settings(deadline=None, database=None, max_examples=30)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(
        st.from_regex(pattern, alphabet=st.characters(codec="ascii"))
    ).lower()

    def matches(query) -> bool:
        return (
            query in text
            if isinstance(query, str)
            else (all if query.needs_all else any)(map(matches, query.terms))
        )

    assert matches(build_trigram_query(pattern))
