"""Trees of set signatures, traversed in pairs to find sets that may overlap enough.

A leaf is one set: its size and a bitmap with one hashed bit for each element.
An inner node has the sizes' range and the combined bits of up to eight nodes.
Two nodes are followed only while some set below one could reach the wanted
similarity with some set below the other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8

#: Node pairs looked at together; the others wait. Each pair can bring FANOUT**2 pairs
#: of the next height, so that this bounds the memory.
_PAIRS = 10_000


@dataclass
class Level:
    """The nodes of one height, for all trees of a forest side by side."""

    tree: np.ndarray
    bits: np.ndarray
    fewest_bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    low_class: np.ndarray
    high_class: np.ndarray
    low_side: np.ndarray
    high_side: np.ndarray
    first: np.ndarray  # of the children, one level down
    end: np.ndarray


def _above(below: Level) -> Level:
    """Join up to ``FANOUT`` neighbours of the same tree."""
    count = len(below.tree)
    begins = np.flatnonzero(np.concatenate([[True], below.tree[1:] != below.tree[:-1]]))
    within = np.arange(count) - np.repeat(begins, np.diff(np.append(begins, count)))
    first = np.flatnonzero(within % FANOUT == 0)
    return Level(
        below.tree[first],
        np.bitwise_or.reduceat(below.bits, first, axis=0),
        np.minimum.reduceat(below.fewest_bits, first),
        np.minimum.reduceat(below.smallest, first),
        np.maximum.reduceat(below.largest, first),
        np.minimum.reduceat(below.low_class, first),
        np.maximum.reduceat(below.high_class, first),
        np.minimum.reduceat(below.low_side, first),
        np.maximum.reduceat(below.high_side, first),
        first,
        np.append(first[1:], count),
    )


def _possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets below these nodes can be similar enough and of different classes and sides."""
    shared = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    most = np.minimum(
        level.largest[a] - np.maximum(level.fewest_bits[a] - shared, 0),
        level.largest[b] - np.maximum(level.fewest_bits[b] - shared, 0),
    )
    # An overlap o of sets of sizes x and y is enough when 100 * o >= percent * (x + y - o).
    enough = (100 + percent) * most >= percent * (level.smallest[a] + level.smallest[b])
    sizes = (100 * level.largest[a] >= percent * level.smallest[b]) & (100 * level.largest[b] >= percent * level.smallest[a])
    one_class = (np.minimum(level.low_class[a], level.low_class[b]) == np.maximum(level.high_class[a], level.high_class[b]))
    one_side = np.minimum(level.low_side[a], level.low_side[b]) == np.maximum(level.high_side[a], level.high_side[b])
    return enough & sizes & ~one_class & ~one_side


def possible_pairs(
    tree: np.ndarray, sizes: np.ndarray, bits: np.ndarray, classes: np.ndarray, sides: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same ``tree`` and different ``classes`` and ``sides`` that may be similar.

    No pair with a Jaccard similarity of ``percent`` or more is missed.
    """
    order = np.lexsort((sizes, tree))
    tree, sizes, bits, classes, sides = (part[order] for part in (tree, sizes, bits, classes, sides))
    own = np.arange(len(tree))
    counts = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Level(tree, bits, counts, sizes, sizes, classes, classes, sides, sides, own, own + 1)]
    while len(np.unique(levels[-1].tree)) < len(levels[-1].tree):
        levels.append(_above(levels[-1]))
    top = np.arange(len(levels[-1].tree))
    waiting, found = [(len(levels) - 1, top, top)], []
    while waiting:
        height, a, b = waiting.pop()
        if len(a) > _PAIRS:
            waiting.append((height, a[_PAIRS:], b[_PAIRS:]))
            a, b = a[:_PAIRS], b[:_PAIRS]
        kept = _possible(levels[height], a, b, percent)
        a, b = a[kept], b[kept]
        if height == 0:
            found.append((order[a], order[b]))
        elif len(a):
            level = levels[height]
            wide, high = level.end[a] - level.first[a], level.end[b] - level.first[b]
            at = np.arange((wide * high).sum()) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
            pair = np.repeat(np.arange(len(a)), wide * high)
            left, right = level.first[a][pair] + at // high[pair], level.first[b][pair] + at % high[pair]
            # A node meets itself at every height but the lowest, where each pair counts once.
            once = left < right if height == 1 else left <= right
            waiting.append((height - 1, left[once], right[once]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
