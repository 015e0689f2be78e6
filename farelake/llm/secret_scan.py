"""Credential detection and redaction using only built-in DataFrame functions.

A trigram index prefilters the rules, so each document is checked only against those it could match. Rules
without a required trigram run on every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    decode,
    encode,
    flatten,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from farelake.llm.trigrams import (
    MATCH_ALL,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)
from farelake.operators.joins import lookup_join

_SPAN_FIELDS = ("kind", "start", "end")


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects leftmost, non-overlapping matches of a Java regex, which must not match an empty string.

    A match whose ``group`` is shorter than ``min_length`` characters is discarded but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of some common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("repository_token", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{30,}"),
    SecretRule("chat_token", r"(?<!\w)xox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) structs, for every row.

    Spans cover the full match and use 0-based, end-exclusive code point offsets. They are sorted by start, then
    by rule order; spans from different rules may overlap. Null or empty text has no spans. Duplicate rows and
    rows with a null id are scanned like any other, and other columns are ignored.
    """
    scanned = _scan(docs.select("doc_id", "text"), rules)
    return scanned.select("document.doc_id", "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with one ``mask``, preserving all rows and columns.

    Text without secrets, including null text, is unchanged.
    """
    text = col("document.text")
    secrets = col("secrets")
    redacted = when(
        size(secrets) > 0, array_join(_split_around_spans(text, secrets), mask)
    ).otherwise(text)
    columns = [
        (redacted if name == "text" else col("document")[name]).alias(name)
        for name in docs.columns
    ]
    return _scan(docs, rules).select(*columns)


def _scan(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its detected ``secrets``."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and one rule per kind")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    postings = build_trigram_postings(
        docs, set().union(*(query.trigrams() for query in queries.values()))
    )
    rows = docs.select("doc_id", struct("*").alias("document"))
    candidates = lookup_join(
        rows, search_postings(postings, queries), ["doc_id"], "left"
    )

    text = col("document.text").cast("string")
    rule_spans = []
    for rule_index, rule in enumerate(rules):
        is_candidate = (
            array_contains("queries", rule.kind) if rule.kind in queries else lit(True)
        )
        rule_spans.append(
            when(
                is_candidate,
                when(
                    text.rlike(rule.pattern), _find_match_spans(text, rule, rule_index)
                ),
            )
        )
    sorted_spans = sort_array(flatten(array_compact(F.array(*rule_spans))))
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return candidates.select("document", secrets.alias("secrets"))


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans. Offsets are derived from the gaps obtained by splitting on the pattern."""

    def match_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all(text, lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    def to_span(match: Column) -> Column:
        start = (match["end"] - match["length"]).alias("start")
        kind = lit(rule.kind).alias("kind")
        return struct(
            start, lit(rule_index).alias("rule"), match["end"].alias("end"), kind
        )

    end_deltas = zip_with(
        split(text, rule.pattern),
        match_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    matches = arrays_zip(
        _running_sums(end_deltas).alias("end"),
        match_lengths(0).alias("length"),
        match_lengths(rule.group).alias("tested"),
    )
    return transform(
        F.filter(matches, lambda match: match["tested"] >= rule.min_length), to_span
    )


def _running_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending to an accumulator would copy it once per value."""

    def add_shifted(sums: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - offset), lit(0))
        )

    def prefix_scan(array: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(array)))), array, add_shifted)

    return _evaluate_once(values, prefix_scan)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans, treating overlapping spans as one.

    With starts and ends sorted separately, there is a gap wherever a start is at or after the previous end.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], F.length(text))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap: gap["start"] <= gap["end"],
    )

    def extract_gaps(utf32: Column) -> Column:
        return transform(
            gaps,
            lambda gap: decode(
                substring(utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])),
                "UTF-32",
            ),
        )

    # UTF-32 uses a fixed four bytes per character, so substrings are located without scanning the preceding text.
    return _evaluate_once(encode(text, "UTF-32"), extract_gaps)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(F.array(value), func)[0]
