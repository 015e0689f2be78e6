"""A lattice of all segmentations of words into subword vocabulary pieces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from farelake.llm.arrays import flatten_bytes, bounds_to_row_indices, run_starts

# SentencePiece marks the start of a word with U+2581. It is replaced with a space here, since words never contain one.
_WORD_BOUNDARY_MARKER = "\u2581"


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model over byte strings. ``scores`` are natural log probabilities; the last is for end-of-text (EOS).

    Pieces are stored in a trie. ``branches`` holds the sorted ``parent * 256 + byte`` keys of all non-root nodes.
    The node at index i has id i + 1 and represents piece ``piece_at[i]``, or no piece if that value is -1.
    """

    branches: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_scores(
        cls, scores: Mapping[bytes, float], eos_probability: float = 0.001
    ) -> SubwordModel:
        """Build a normalized model from log weights. Missing bytes get the minimum, so any text can be segmented."""
        scores = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values())
        ) | dict(scores)
        prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {
            prefix: node_id for node_id, prefix in enumerate([b"", *sorted_prefixes])
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        log_weights = np.array(list(scores.values()), float)
        log_weights += np.log1p(-eos_probability) - np.logaddexp.reduce(log_weights)
        return cls(
            np.array(
                [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in sorted_prefixes]),
            np.append(log_weights, np.log(eos_probability)),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str, ranked: bool = False) -> SubwordModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities, whereas BPE models store negated ranks. Set ``ranked`` for a
        BPE model to convert its ranks to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id)
            .replace(_WORD_BOUNDARY_MARKER, " ")
            .encode(): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if _WORD_BOUNDARY_MARKER not in processor.id_to_piece(piece_id)[1:]
            and not any(check(piece_id) for check in reserved_checks)
        }
        if ranked:
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = dict(zip(ranked_pieces, -np.log(np.arange(1, len(scores) + 1))))
        return cls.from_scores(scores)

    def updated(self, counts: np.ndarray) -> SubwordModel:
        """Return a model re-estimated from piece and EOS counts, with add-0.5 smoothing."""
        return replace(self, scores=np.log(counts + 0.5) - np.log((counts + 0.5).sum()))


class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte positions, and edges are piece occurrences."""

    def __init__(self, model: SubwordModel, words: pa.Array):
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_indices = bounds_to_row_indices(offsets)
        starts, ends, self._pieces = _find_piece_matches(
            model, data, offsets[word_indices + 1]
        )
        self._model = model
        self._words = word_indices[starts]
        # A word of n bytes has n + 1 lattice nodes.
        self._origins, self._targets = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._places = len(data) + len(words)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return self._sweep(self._origins, self._targets, self._firsts)[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(self._origins, self._targets, self._firsts)
        backward = self._sweep(self._targets, self._origins, self._lasts)
        edge_log_probs = (
            forward[self._origins]
            + self._model.scores[self._pieces]
            + backward[self._targets]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(self._model.scores))

    def _sweep(
        self, origins: np.ndarray, targets: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the log-sum-exp of path scores from each word's start node to its nodes, vectorized across words."""
        depths = np.abs(targets - start_nodes[self._words])
        order = np.argsort(depths * self._places + targets)
        origins = origins[order]
        targets = targets[order]
        scores = self._model.scores[self._pieces[order]]
        edge_offsets = run_starts(targets)
        level_offsets = np.append(
            run_starts(depths[order][edge_offsets]), len(edge_offsets)
        )
        target_nodes = targets[edge_offsets]
        edge_offsets = np.append(edge_offsets, len(targets))
        log_weights = np.zeros(self._places)
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = log_weights[origins[edges]] + scores[edges]
            log_weights[target_nodes[start:end]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:end] - edges.start
            )
        return log_weights


def _find_piece_matches(
    model: SubwordModel, data: np.ndarray, word_ends: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and id of every piece in ``data`` by traversing the trie from all byte offsets at once."""
    starts = ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = [(starts[:0],) * 3]
    while len(starts):
        branch_keys = nodes * 256 + data[ends]
        branch_idx = np.searchsorted(model.branches, branch_keys, "right") - 1
        has_branch = model.branches[branch_idx] == branch_keys
        starts = starts[has_branch]
        ends = ends[has_branch] + 1
        branch_idx = branch_idx[has_branch]
        is_piece = model.piece_at[branch_idx] >= 0
        matches.append(
            (starts[is_piece], ends[is_piece], model.piece_at[branch_idx[is_piece]])
        )
        can_extend = ends < word_ends[starts]
        starts = starts[can_extend]
        ends = ends[can_extend]
        nodes = branch_idx[can_extend] + 1
    return [np.concatenate(column) for column in zip(*matches)]
