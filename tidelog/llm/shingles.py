"""Word and shingle hashes of UTF-8 texts, computed on whole Arrow buffers.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased. All functions work
on several texts at once, so their cost is a few NumPy passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidelog.functions.shipping import ship_by_value

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return table


def _kinds() -> np.ndarray:
    """0 for white space, 1 for letters, digits and non-ASCII bytes, 2 for punctuation."""
    kinds = np.full(256, 2, dtype=np.uint8)
    kinds[48:58] = kinds[65:91] = kinds[97:123] = kinds[128:] = 1
    kinds[_is_space()] = 0
    return kinds


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte: A-Z like a-z, white space zero."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(1))
    values[_is_space()] = 0
    return values


IS_SPACE = _is_space()
KINDS = _kinds()
BYTE_VALUES = _byte_values()


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``chunk_bytes``: first row, last row (exclusive),
    their bytes, and each row's byte offsets. Null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes the words of a chunk of texts; keeps its power tables. With
    ``split_punctuation``, runs of punctuation are words of their own."""

    def __init__(self, split_punctuation: bool = False) -> None:
        self.split_punctuation = split_punctuation
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and for each text the index of its first
        word (with the number of words at the end)."""
        n = len(data)
        if n == 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        if len(self.up) < n:
            self.up = powers(_BASE, n)
            self.down = powers(pow(_BASE, -1, 2**64), n)
        word = ~IS_SPACE[data]
        starts = word.copy()
        if self.split_punctuation:
            kinds = KINDS[data]
            starts[1:] &= kinds[1:] != kinds[:-1]
        else:
            starts[1:] &= ~word[:-1]
        inner = offsets[(offsets > 0) & (offsets < n)]
        starts[inner] = word[inner]
        at = np.flatnonzero(starts)
        bounds = np.searchsorted(at, offsets)
        if len(at) == 0:
            return np.zeros(0, dtype=np.uint64), bounds
        sums = np.add.reduceat(BYTE_VALUES[data] * self.up[:n], at)
        return mix(sums * self.down[at]), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the hashes of its runs of ``width`` words in order; a
    shorter text is one run; a text without words has none."""
    factors = [np.uint64(_BASE * (2 * k + 3) & (2**64 - 1)) for k in range(width)]
    n = len(words) - width + 1
    if n > 0:
        runs = words[:n] * factors[0]
        for k in range(1, width):
            runs += words[k:n + k] * factors[k]
        runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(runs[a:b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for k in range(b - a):
                short = short + words[a + k:a + k + 1] * factors[k]
            out.append(mix(short ^ np.uint64(_BASE)))
        else:
            out.append(words[:0])
    return out


def shingles_of_batch(column: pa.Array, hasher: WordHasher, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The shingle hashes of every text of an Arrow column, in row order."""
    for _, _, data, offsets in text_chunks(column):
        words, bounds = hasher(data, offsets)
        yield from shingle_hashes(words, bounds, width)


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list<int64> column from one array a row."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.uint64).view(np.int64)))


ship_by_value(__name__)
