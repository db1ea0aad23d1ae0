"""Canonical length-limited Huffman codes for arrays of token ids.

Code words are at most ``MAX_BITS`` long, so a table of that many bits decodes
one id a look-up. A block of ids stores the bit offset of every
``CHECKPOINT``-th id; decoding advances from all checkpoints at once.
"""

from __future__ import annotations

import numpy as np

from tidelog.functions.shipping import ship_by_value

MAX_BITS = 20
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts, by
    merging packages: level by level, pairs of the cheapest items join the
    symbols, and each symbol among the items finally needed adds a bit."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.uint8)
    order = np.argsort(counts, kind="stable")
    own = counts[order].astype(np.float64)
    items, symbols = own, []
    for _ in range(max_bits):
        symbols.append(None)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1) if len(symbols) > 1 else own[:0]
        merged = np.concatenate([own, pairs])
        ranked = np.argsort(merged, kind="stable")
        symbols[-1], items = ranked < n, merged[ranked]
    lengths, needed = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for level in reversed(symbols):
        taken = int(level[:needed].sum())
        lengths[order[:taken]] += 1
        needed = 2 * (needed - taken)
    return lengths


class Code:
    """The canonical code of ids given in rising order with their lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        sizes = lengths[order].astype(np.int64)
        spans = np.int64(1) << (MAX_BITS - sizes)
        starts = np.cumsum(spans) - spans
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint8)
        self.words = np.zeros(len(self.bits), dtype=np.uint64)
        self.bits[ids] = lengths
        self.words[ids[order]] = (starts >> (MAX_BITS - sizes)).astype(np.uint64)
        used = int(spans.sum())
        self.table = np.zeros(1 << MAX_BITS, dtype=np.uint32)
        self.table[:used] = np.repeat(ids[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of ``ids``, and the bit offset of every checkpoint."""
        sizes = self.bits[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        cells = np.zeros(int(ends[-1] >> 6) + 2 if len(ids) else 1, dtype=np.uint64)
        if len(ids):
            words, cell, room = self.words[ids], starts >> 6, 64 - (starts & 63) - sizes
            inside = np.where(room >= 0, words << np.maximum(room, 0).astype(np.uint64), words >> np.maximum(-room, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            cells[cell[first]] = np.bitwise_or.reduceat(inside, first)
            over = np.flatnonzero(room < 0)  # at most one word crosses into each cell
            cells[cell[over] + 1] |= words[over] << (64 + room[over]).astype(np.uint64)
        return cells.astype(">u8").tobytes(), starts[::CHECKPOINT].astype("<u8").tobytes()

    def decode(self, data: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        raw = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
        at = np.frombuffer(checkpoints, dtype="<u8").astype(np.int64)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.zeros((CHECKPOINT, len(at)), dtype=np.uint32)
        last = 8 * (len(windows) - 1)
        for step in range(min(CHECKPOINT, n)):
            spot = windows[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)
            out[step] = self.table[spot & np.uint32((1 << MAX_BITS) - 1)]
            at = np.minimum(at + self.bits[out[step]], last)
        return out.T.reshape(-1)[:n]


ship_by_value(__name__)
