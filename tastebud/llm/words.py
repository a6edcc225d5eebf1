"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop.

A word is a run of bytes other than space and ``\\x09-\\x0D``; A-Z count as a-z.
Words never span two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about this many bytes, which keeps arrays in cache.
_RUN = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of splitmix64); a bijection."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each text's bounds.

    A null text is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_runs(column: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a column, about ``size`` bytes at a time, so that arrays over
    their bytes stay small: first and last index, the bytes and the texts' bounds in them."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    codes = mix(np.arange(256, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return space, codes


@dataclass
class TokenRun:
    """The tokens of some consecutive texts of a column."""

    first: int           # index of the first text
    bounds: np.ndarray   # of each text's tokens
    starts: np.ndarray   # byte place of each token in the run
    texts: np.ndarray    # byte place of each text in the run
    data: np.ndarray     # the run's bytes
    _letters: np.ndarray
    _begins: np.ndarray

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, and where each token begins in them."""
        return self._letters, self._begins

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A hash per token, of all its bytes or of its first ``letters``."""
        if not len(self._begins):
            return np.zeros(0, np.uint64)
        lengths = np.diff(self._begins, append=len(self._letters))
        place = np.arange(len(self._letters)) - np.repeat(self._begins, lengths)
        weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
        if letters:
            weights[letters:] = 0
        return mix(np.add.reduceat(_byte_codes()[1][self._letters] * weights[place], self._begins))


def token_runs(column: pa.Array, between: np.ndarray | None = None) -> Iterator[TokenRun]:
    """Tokens of a text column: runs of bytes not marked in ``between`` (white space)."""
    space = _byte_codes()[0] if between is None else between
    data, bounds = text_bytes(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _RUN, "right")) - 1)
        run = data[bounds[first]:bounds[last]]
        at = bounds[first:last + 1] - bounds[first]
        filled = at[:-1][at[1:] > at[:-1]]
        inside = ~space[run]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[filled] = inside[filled]  # a text's first byte never continues a token
        starts = np.flatnonzero(begins)
        yield TokenRun(first, np.searchsorted(starts, at), starts, at, run,
                       run[inside], np.flatnonzero(begins[inside]))
        first = last


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash every word of a text column.

    Yields runs of consecutive texts: the index of the first text, the hashes of
    the run's words in order, and the bounds of each text's words in them.
    """
    for run in token_runs(column):
        yield run.first, run.hashes(), run.bounds


def sequence_hashes(hashes: np.ndarray, size: int, places: tuple[int, ...] | None = None) -> np.ndarray:
    """A hash of every ``size`` consecutive words, of those at ``places`` only."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in places or range(size):
        total += mix(hashes[k:k + n] + np.uint64(k + 1))
    return mix(total)
