"""Vectorized pre-tokenization of UTF-8 text into words for byte-level BPE.

A word is an English contraction, a run of letters, digits or other symbols with at most one leading space,
or whitespace. The last character of a whitespace run is split off to start the next word.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from farelake.llm.arrays import concat_ranges

# One sample per character class: letter, digit, other symbol and whitespace.
_CHAR_CLASS_SAMPLES = "a0!\t"
_WHITESPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Finds word boundaries. Character classes come from the tokenizers library to match its Unicode tables."""

    def __init__(self):
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._known: dict[int, int] = {}
        self._ascii_kinds = np.array(
            [self._kind((byte & 0x7F) << 24) for byte in range(256)], np.uint8
        )

    def cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a word boundary mask over all ``len(data) + 1`` offsets. ``text_bounds`` delimits the texts."""
        char_classes = self._kinds(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_bounds] = True
        is_word_boundary = is_text_boundary.copy()
        is_word_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        whitespace_ends = (
            np.flatnonzero(
                is_word_boundary[1:]
                & ~is_text_boundary[1:]
                & (char_classes == _WHITESPACE_CLASS)
            )
            + 1
        )
        last_whitespace = whitespace_ends - 1
        is_word_boundary[whitespace_ends] = data[last_whitespace] != ord(" ")
        for _ in range(3):
            last_whitespace -= (data[last_whitespace] & 0xC0) == 0x80
        is_word_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero(is_word_boundary[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            (
                is_word_boundary[matches + 1],
                is_word_boundary[matches + 1 + len(suffix)],
            ) = (False, True)
        return is_word_boundary

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._ascii_kinds[data]
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        padded_bytes = data.take(
            lead_positions[:, None] + np.arange(4), mode="clip"
        ) * (np.arange(4) < widths[:, None])
        characters, inverse = np.unique(
            padded_bytes.view(">u4").ravel().astype(np.uint32), return_inverse=True
        )
        multibyte_classes = np.array(
            [self._kind(character) for character in characters.tolist()], np.uint8
        )
        char_classes.put(
            concat_ranges(lead_positions, widths),
            np.repeat(multibyte_classes[inverse], widths),
            mode="clip",
        )
        return char_classes

    def _kind(self, packed_char: int) -> int:
        """Classify a character, given as UTF-8 padded to four bytes, by the sample it forms a single word with."""
        if packed_char not in self._known:
            character = packed_char.to_bytes(4).decode(errors="replace")[0]
            self._known[packed_char] = [
                len(self._split(sample + character)) for sample in _CHAR_CLASS_SAMPLES
            ].index(1)
        return self._known[packed_char]
