"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z. Hashes have
64 bits and depend on nothing but the word's bytes, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed by itself.
SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, b, np.uint64)))) for b in (_BASE, _INVERSE))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: first row, row after the last, their bytes, and each text's offset.

    A null text counts as an empty one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of all words in the texts of one slice; ``between`` marks the byte values outside words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:stop]``."""
    powers, inverse = _powers(1 << max(SLICE_BYTES.bit_length(), len(values).bit_length()))
    total = np.concatenate(([np.uint64(0)], np.cumsum(values * powers[: len(values)])))
    return mix((total[stops] - total[starts]) * inverse[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random number for each byte, with A-Z as a-z."""
    return _BYTE_VALUES[_LOWER[data]]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the texts of one slice, and the index of each text's first word (and one past the last)."""
    first, last = word_spans(data, offsets)
    return span_hashes(byte_values(data), first, last + 1), np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, with repeats, and the index of each text's first run.

    A text of fewer words gives one run of all its words; a text without words gives none.
    """
    count = np.diff(bounds)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(count)), runs)
    at = np.arange(first[-1]) - first[text] + bounds[text]
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        part = mix(padded[at + k] + np.uint64((k + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        out += np.where(at + k < bounds[text + 1], part, np.uint64(0))
    return mix(out), first
