"""An FM-index over sequences of integers, searched for many patterns at once.

The Burrows-Wheeler transform of the joined sequences is kept as a wavelet
matrix: one bit for each symbol and level, with a count for every 64 bits.
Backward search narrows an interval of suffixes by one symbol at a time.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, or of a few more."""
    rank, span = symbols.astype(np.int64), 1
    while True:
        behind = np.zeros(len(rank), dtype=np.int64)
        if span < len(rank):
            behind[:-span] = rank[span:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + behind
        order = np.argsort(key, kind="stable")
        span *= 2
        if span >= depth:
            return order
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])


class FmIndex:
    """Indexes ``symbols``, integers from 0, for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.size = len(symbols)
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        column = symbols[suffix_order(symbols, depth) - 1].astype(np.int64)
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            ones = (column >> level) & 1 == 1
            padded = np.zeros((self.size // 64 + 1) * 64, dtype=bool)
            padded[: self.size] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(self.size - int(ones.sum()))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(int(symbols.max(initial=0)) + 1)
        self.origin = self._descend(every, np.zeros(len(every), dtype=np.int64))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            block, rest = places >> 6, (places & 63).astype(np.uint64)
            part = self.bits[level][block] & ((np.uint64(1) << rest) - np.uint64(1))
            ones = self.before[level][block] + np.bitwise_count(part)
            one = (symbols >> (self.levels - 1 - level)) & 1 == 1
            places = np.where(one, self.zeros[level] + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each pattern; ``high - low`` is how often the new one occurs."""
        start = self.smaller[symbols] - self.origin[symbols]
        both = self._descend(np.tile(symbols, 2), np.concatenate([low, high]))
        return start + both[: len(low)], start + both[len(low) :]

    def repeated(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of at least ``window`` symbols that occur twice or more in the index.

        The patterns are ``symbols[start:end]``. Returns the pattern, first
        symbol and end of each run. Every pattern is read backwards from an end;
        where its match cannot grow, the next end is the first that could still
        close a window not seen yet.
        """
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        which = np.flatnonzero(ends - starts >= window)
        end = ends[which]
        at, low, high = end.copy(), np.zeros(len(which), dtype=np.int64), np.full(len(which), self.size)
        while len(which):
            begins = at == starts[which]
            next_low, next_high = self.extend(symbols[np.maximum(at - 1, 0)], low, high)
            grows = ~begins & (next_high - next_low >= 2)
            stuck = ~grows
            long = stuck & (end - at >= window)
            found.append((which[long], at[long], end[long]))
            end = np.where(long, at - 1 + window, np.where(stuck, end - 1, end))
            at = np.where(grows, at - 1, end)
            low, high = np.where(grows, next_low, 0), np.where(grows, next_high, self.size)
            alive = ~begins & (end - starts[which] >= window)
            which, end, at, low, high = (part[alive] for part in (which, end, at, low, high))
        if not found:
            return (np.zeros(0, dtype=np.int64),) * 3
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))
