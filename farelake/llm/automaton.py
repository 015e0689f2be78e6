"""Word-level generalized suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import list_array
from farelake.llm.texts import TokenizedTexts


def build_automaton(texts: pa.Array, doc_ids: np.ndarray) -> bytes:
    """Build and serialize a word-level suffix automaton. Each state stores the lowest document ID it occurs in."""
    order = np.argsort(doc_ids, kind="stable")
    tokens = TokenizedTexts.of(texts.take(order))
    builder = _AutomatonBuilder()
    symbols = tokens.codes.tolist()
    for doc_id, (start, end) in zip(
        doc_ids[order].tolist(), pairwise(tokens.bounds.tolist())
    ):
        builder.add(symbols[start:end], doc_id)

    columns = {
        "words": tokens.distinct,
        "degrees": np.fromiter(map(len, builder.moves), np.int32),
        "symbols": np.fromiter(chain.from_iterable(builder.moves), np.int32),
        "targets": np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        ),
        "links": np.array(builder.links, np.int32),
        "lengths": np.array(builder.lengths, np.int32),
        "earliest": np.array(builder.earliest, np.int64),
    }
    batch = pa.record_batch(
        {name: list_array(values, [0, len(values)]) for name, values in columns.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Automaton:
    """A suffix automaton for matching texts, deserialized from the output of ``build_automaton``."""

    def __init__(self, serialized: bytes):
        self._words, *columns = (
            column.flatten()
            for column in pa.ipc.open_stream(serialized).read_next_batch().columns
        )
        degrees, symbols, targets, *state_columns = (
            column.to_numpy() for column in columns
        )
        self._links, self._lengths, self._earliest = (
            column.tolist() for column in state_columns
        )
        sources = np.repeat(np.arange(len(degrees)), degrees)
        self._moves = dict(
            zip((sources + self._stride(symbols)).tolist(), targets.tolist())
        )

    def matching_statistics(
        self, tokens: TokenizedTexts, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest sequence ending at each token that occurs in a document with a lower ID."""
        vocab_indices = (
            pc.index_in(tokens.distinct, self._words).fill_null(-1).to_numpy()
        )
        symbols = self._stride(vocab_indices)[tokens.codes].tolist()
        match_lengths = []
        get_transition = self._moves.get
        suffix_links = self._links
        lengths = self._lengths
        min_doc_ids = self._earliest
        for doc_id, (start, end) in zip(
            doc_ids.tolist(), pairwise(tokens.bounds.tolist())
        ):
            state = match_length = 0
            for symbol in symbols[start:end]:
                while True:
                    target = get_transition(symbol + state)
                    if target and min_doc_ids[target] < doc_id:
                        state, match_length = target, match_length + 1
                        break
                    if not state:
                        break
                    state = suffix_links[state]
                    match_length = lengths[state]
                match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)

    def _stride(self, symbols: np.ndarray) -> np.ndarray:
        """Scale symbols by the number of states so that ``symbol + state`` is a unique transition key."""
        return symbols.astype(np.int64) * len(self._links)


class _AutomatonBuilder:
    """Online suffix automaton builder. Add documents in ID order so each state's first document has its lowest ID."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.earliest = [0]

    def add(self, symbols: list[int], doc_id: int) -> None:
        transitions = self.moves
        suffix_links = self.links
        last = 0
        for symbol in symbols:
            if symbol in transitions[last]:
                last = self._extension(last, symbol)
                continue
            state = last
            last = self._new_state({}, 0, self.lengths[last] + 1, doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = self._extension(state, symbol)

    def _extension(self, state: int, symbol: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``symbol``, cloning the target if needed."""
        transitions, suffix_links = self.moves, self.links
        target = transitions[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = suffix_links[target] = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            length,
            self.earliest[target],
        )
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        return clone

    def _new_state(
        self,
        transitions: dict[int, int],
        suffix_link: int,
        length: int,
        min_doc_id: int,
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        self.earliest.append(min_doc_id)
        return len(self.links) - 1
