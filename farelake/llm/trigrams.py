"""Derive trigram queries from regular expressions and evaluate them against an inverted index.

The derivation follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax tree
from Python's regex parser. Trigrams are lowercase ASCII, so one index serves both case-sensitive and
case-insensitive patterns. A query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    lower,
    size,
    when,
)

from farelake.llm.texts import text_or_empty

# Maximum number of literal strings that part of a pattern may expand to.
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that tests whether a document's trigram array satisfies the query."""
        predicates = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of ``pattern`` satisfies.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-only syntax.
    """
    if "&&" in pattern or re.search(r"\[[^\]]*\[", pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build an inverted index of the given trigrams, with one row per ``trigram`` and ``doc_id`` containing it."""
    lowercased = docs.select("doc_id", lower(text_or_empty()).alias("folded"))
    matched_trigrams = array(
        *(
            when(col("folded").contains(trigram), trigram)
            for trigram in sorted(trigrams)
        )
    )
    return lowercased.select(
        explode(matched_trigrams.cast("array<string>")).alias("trigram"), "doc_id"
    ).dropna(subset="trigram")


def search_postings(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each matching ``doc_id`` in the posting lists with the names of the ``queries`` it satisfies."""
    doc_trigrams = postings.groupBy("doc_id").agg(collect_set("trigram").alias("found"))
    query_names = array(
        *(when(query.holds(col("found")), name) for name, query in queries.items())
    )
    matches = doc_trigrams.select(
        "doc_id", array_compact(query_names.cast("array<string>")).alias("queries")
    )
    return matches.filter(size("queries") > 0)


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _literals_query(literals: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _sequence_query(nodes: Sequence) -> TrigramQuery:
    """Split a sequence into runs that expand to literals and the nodes between them, and AND their queries."""
    required, literals = [], {""}
    for node in nodes:
        expansions = _expand_node(*node)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
        else:
            required += [
                _literals_query(literals),
                MATCH_ALL if expansions else _node_query(*node),
            ]
            literals = expansions or {""}
    return _all_of([*required, _literals_query(literals)])


def _node_query(opcode, value) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[-1]))
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and value[0] > 0
    ):
        return _sequence_query(list(value[-1]) * min(value[0], 3))
    return MATCH_ALL


def _expand_node(opcode, value) -> set[str] | None:
    """Return every string a node can match, lowercased, or None if there are too many or any is not ASCII."""
    if opcode is syntax.LITERAL:
        return (
            {chr(value).lower()} if value < 128 and chr(value).isprintable() else None
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        alternatives = [value[-1]]
    elif opcode is syntax.BRANCH:
        alternatives = value[-1]
    elif opcode is syntax.IN:
        alternatives = [[member] for member in value]
    elif (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= _MAX_EXPANSIONS
    ):
        alternatives = [
            list(value[-1]) * repeats for repeats in range(value[0], value[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})
        for nodes in alternatives
    ]
    return (
        None
        if None in expansions
        else _concat_expansions({""}, set().union(*expansions))
    )


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
