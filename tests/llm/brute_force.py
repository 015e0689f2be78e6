"""Brute-force Python reference implementations of the operators that check every window, pair or document."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from farelake.llm.secret_scan import DEFAULT_RULES
from tests.llm.corpora import split_words


def get_removed_spans(is_removed: list[bool]) -> list[dict]:
    runs = [
        list(indices)
        for removed, indices in groupby(range(len(is_removed)), is_removed.__getitem__)
        if removed
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def remove_repeated_windows(symbols, window_size: int, is_duplicate) -> tuple:
    is_removed = [False] * len(symbols)
    for start in range(len(symbols) - window_size + 1):
        if is_duplicate(symbols[start : start + window_size]):
            is_removed[start : start + window_size] = [True] * window_size
    remaining = [symbol for symbol, removed in zip(symbols, is_removed) if not removed]
    return len(symbols), sum(is_removed), get_removed_spans(is_removed), remaining


def remove_duplicate_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_doc_id = {}
    result = []
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_doc_id.setdefault(words[start : start + window_size], doc_id)
    for doc_id, words in docs:
        *stats, remaining = remove_repeated_windows(
            words,
            window_size,
            lambda window: doc_id is not None and min_doc_id[window] < doc_id,
        )
        result.append((doc_id, *stats, " ".join(remaining)))
    return result


def without_repeated_bytes(rows: list[tuple], window_size: int) -> list[tuple]:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + window_size]
        for _, data in docs
        for start in range(len(data) - window_size + 1)
    )
    deduplicated = [
        (
            doc_id,
            *remove_repeated_windows(
                data, window_size, lambda window: counts[window] > 1
            ),
        )
        for doc_id, data in docs
    ]
    return [(*fields, bytes(remaining)) for *fields, remaining in deduplicated]


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets: list[tuple], threshold_pct: int) -> list[tuple]:
    valid_sets = sorted(
        (row for row in shingle_sets if row[0] is not None and row[1]),
        key=lambda row: row[0],
    )
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(valid_sets, 2)
        if left_id != right_id
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]


def cluster_near_duplicates(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, threshold_pct):
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def top_k_by_bm25(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(split_words(text, lower=True)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    avg_doc_length = sum(term_freq.total() for _, term_freq in doc_terms) / len(
        doc_terms
    )

    def compute_bm25(terms: set[str], term_freq: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freq.total() / avg_doc_length)
        idf_ratio = {
            term: (len(doc_terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            for term in terms & set(term_freq)
        }
        return math.fsum(
            math.log1p(idf_ratio[term])
            * term_freq[term]
            * 2.2
            / (term_freq[term] + length_norm)
            for term in idf_ratio
        )

    query_terms, result = defaultdict(set), []
    for query_id, text in queries:
        query_terms[query_id] |= set(split_words(text, lower=True))
    for query_id in sorted(set(query_terms) - {None}):
        ranked = sorted(
            (-compute_bm25(query_terms[query_id], term_freq), doc_id)
            for doc_id, term_freq in doc_terms
        )[:k]
        result += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return result


def recall_at_k(hits: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k using every 20th vector as a query, and assert that the scores match the exact dot products."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [hit[3] for hit in hits] == pytest.approx(
        [scores[query, neighbour] for query, _, neighbour, _ in hits]
    )
    ground_truth = {
        (query, neighbour)
        for query in range(0, len(vectors), 20)
        for neighbour in np.argsort(-scores[query])[:k]
    }
    assert len(hits) == len(ground_truth)
    return len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in hits}
    ) / len(ground_truth)


def compute_unigram_stats(rows: list[tuple], is_held_out) -> list[tuple]:
    docs = [(doc_id, [*split_words(text, lower=True), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in docs
    ]


def secrets_in(text: str | None, rules=DEFAULT_RULES) -> list[dict]:
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]
