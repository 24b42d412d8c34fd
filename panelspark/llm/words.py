"""Words of whole Arrow text columns as flat NumPy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Every function works on a batch of documents at once: words carry
a 64-bit hash of their bytes, and ``first[i]:first[i + 1]`` are the words of
document ``i``. Null texts count as empty. Hashes depend on the bytes alone,
so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPAN = 1 << 18
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits of a hash can be used."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, _SPAN), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have


@dataclass
class Words:
    data: np.ndarray  #: the bytes of all texts, as hashed
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: per document its first word, and the total at the end

    @cached_property
    def hash(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)[0]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_spans(data: np.ndarray, start: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each array of ends, a hash of the bytes of each span; starts ascend and spans don't cross words."""
    out = [np.empty(len(start), np.uint64) for _ in ends]
    i = 0
    while i < len(start):
        base = int(start[i])
        j = max(i + 1, int(np.searchsorted(start, base + _SPAN)))
        part = data[base:int(max(end[j - 1] for end in ends))]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power("up", _STEP, len(part))[:len(part)], out=sums[1:])
        at = start[i:j] - base
        low, down = sums[at], _power("down", pow(_STEP, -1, 1 << 64), len(part))[at]
        for found, end in zip(out, ends):
            found[i:j] = mix((sums[end[i:j] - base] - low) * down)
        i = j
    return out


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of documents of about ``limit`` bytes: their rows, bytes and offsets.

    A longer document comes whole in a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield slice(i, j), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """The words of the documents whose bytes lie between ``offsets``; ``lower`` folds A-Z.

    ``gaps`` says for each byte value whether it separates words.
    """
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


_PLACE = mix(np.arange(11, 43, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each document has.

    A document with fewer words, but at least one, gives its whole word
    sequence as a single shingle; one without words gives none.
    """
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    long = np.repeat(counts >= width, runs)
    at = np.arange(runs.sum()) + np.repeat(words.first[:-1] - (np.cumsum(runs) - runs), runs)
    sums = np.zeros(len(at), np.uint64)
    length = np.where(long, width, np.repeat(counts, runs))
    for k in range(width):
        here = length > k
        sums[here] += words.hash[at[here] + k] * _PLACE[k]
    return mix(sums + length.astype(np.uint64) * _PLACE[-1]), runs
