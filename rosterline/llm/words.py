"""Vectorized word tokenization of text batches for word-based models."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts concatenated as lowercase code points, with 0 for non-word characters.

    Word n is ``codes[starts[n]:ends[n]]``. Text t starts at offset ``origins[t]`` and contains the
    words from index ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str | None], also: str = "", infix_chars: str = ""
    ) -> Self:
        """Split texts into runs of letters and ``also``, allowing ``infix_chars`` between two."""
        strings = [text or "" for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        codes = _build_word_char_table(also)[code_points]
        for char in infix_chars:
            positions = np.flatnonzero(code_points == ord(char))
            codes[
                positions[(codes[positions - 1] > 0) & (codes[positions + 1] > 0)]
            ] = ord(char)
        boundaries = np.flatnonzero(np.diff(codes > 0)) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in strings)])
        return cls(
            codes, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spellings(self, start: int, stop: int) -> list[str]:
        """Return the words from index ``start`` to ``stop`` (exclusive) as strings."""
        if start >= stop:
            return []
        span = self.codes[self.starts[start] : self.ends[stop - 1]]
        return span.tobytes().decode("utf-32-le").replace("\0", " ").split()


@cache
def _build_word_char_table(also: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    code_points = [*letters.tolist(), *map(ord, also)]
    table[code_points] = [ord(chr(code_point).lower()[0]) for code_point in code_points]
    return table
