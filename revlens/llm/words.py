"""Splitting whole Arrow columns of text into hashed words with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Each word gets a 64-bit key that depends on its bytes alone, so equal words
have equal keys in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SEGMENT_BYTES = 1 << 20

_U64 = np.uint64
_BYTE_STEP = 0x9E3779B97F4A7C15 | 1
_WORD_STEP = 0xD6E8FEB86659FD93 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = np.asarray(x, dtype=_U64).copy()
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


@lru_cache(maxsize=8)
def _powers(step: int, length: int) -> np.ndarray:
    out = np.full(length, _U64(step % 2**64))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(step: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of an odd ``step`` modulo 2**64, and of its inverse."""
    room = 1 << max(10, (length - 1).bit_length())
    return _powers(step, room)[:length], _powers(pow(step, -1, 2**64), room)[:length]


@lru_cache(maxsize=4)
def _byte_tables(lower: bool, marks: bool) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(_BYTE_STEP))
    if lower:
        values[65:91] = values[97:123]
    separator = np.zeros(256, dtype=bool)
    separator[[32, *range(9, 14)]] = True
    if not marks:
        separator[[b for b in range(128) if not chr(b).isalnum()]] = True
    return values, separator


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``data[begin[i]:end[i]]``; text ``t`` has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left_in_text(self) -> np.ndarray:
        """For each word, how many words of its text start at it or after it."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.key))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False, marks: bool = True) -> Words:
    """Find all words; without ``marks``, ASCII punctuation separates words as space does."""
    data, at = text_bytes(texts)
    values, separator = _byte_tables(lower, marks)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, _U64), np.zeros(len(at), np.int64))
    inside = ~separator[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    key = np.empty(len(begin), dtype=_U64)
    word = 0
    while word < len(begin):  # in segments, so that memory stays a small multiple of the text
        last = max(word + 1, int(np.searchsorted(end, begin[word] + SEGMENT_BYTES, side="right")))
        low, high = int(begin[word]), int(end[last - 1])
        up, down = powers(_BYTE_STEP, high - low)
        total = np.zeros(high - low + 1, dtype=_U64)
        np.cumsum(values[data[low:high]] * up, out=total[1:])
        b, e = begin[word:last] - low, end[word:last] - low
        key[word:last] = (total[e] - total[b]) * down[b]
        word = last
    return Words(data, begin, end, mix(key), np.searchsorted(begin, at))


def run_keys(words: Words | np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for the ``length`` consecutive words that start at each word.

    Runs near the end of the array, and runs that cross into the next text,
    mean nothing; callers select with ``left_in_text``.
    """
    key = words.key if isinstance(words, Words) else words
    n = len(key)
    if n < length:
        return np.zeros(0, dtype=_U64)
    up, down = powers(_WORD_STEP, n)
    total = np.zeros(n + 1, dtype=_U64)
    np.cumsum(key * up, out=total[1:])
    return mix((total[length:] - total[:-length]) * down[: n - length + 1] + _U64(length))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text.

    When all are done, freed memory goes back to the system: Spark keeps the worker for other tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(total, total[row] + limit, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def signed(x: np.ndarray) -> pa.Array:
    """64-bit keys as the signed longs that Spark stores."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
