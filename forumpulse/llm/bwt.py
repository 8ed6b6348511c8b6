"""Groups of equal substrings of a text, from its Burrows-Wheeler transform.

Suffixes are ordered by their first ``depth`` bytes, with the text read as a
ring.  Intervals of the transform are then extended backwards, one character a
level, breadth first.  The first interval that ends at a boundary between two
suffixes fixes their common prefix: its length is the level.  Levels rise up to
the least length asked for, so boundaries still open then lie within groups of
suffixes that share at least that much.
"""

from __future__ import annotations

import numpy as np

PACKED = 1 << 21  # from this size on, two ranks and a place don't fit one 64-bit number


def _places(size: int) -> type:
    """The integer type for places in a text of ``size`` bytes; narrow ones halve the memory to move."""
    return np.int32 if size < np.iinfo(np.int32).max else np.int64


def _ranks(order: np.ndarray, changes: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changes)
    return ranks


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts, ordered by their first ``depth`` bytes (prefix doubling from 8 bytes)."""
    size = len(text)
    ring = np.resize(text, size + 8)
    keys = np.zeros(size, np.uint64)
    for place in range(8):
        keys = (keys << np.uint64(8)) | ring[place:place + size]
    order = np.argsort(keys)
    ordered = keys[order]
    ranks, known = _ranks(order, np.r_[False, ordered[1:] != ordered[:-1]]), 8
    while known < depth:
        step = min(known, depth - known)
        following = np.roll(ranks, -(step % size))
        if size <= PACKED:
            packed = np.sort((ranks << 42) | (following << 21) | np.arange(size))
            order, ordered = packed & (PACKED - 1), packed >> 21
        else:
            pairs = ranks * size + following
            order = np.argsort(pairs)
            ordered = pairs[order]
        ranks, known = _ranks(order, np.r_[False, ordered[1:] != ordered[:-1]]), known + step
    return order


def shared_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``; -1 where it has ``least`` bytes or more."""
    size, whole = len(text), _places(len(text))
    transform = text[order - 1]
    by_char = np.argsort(transform, kind="stable").astype(whole)  # rows in the order of their extended suffixes
    extended = np.empty(size, whole)
    extended[by_char] = np.arange(size, dtype=whole)
    same = np.diff(transform[by_char]) == 0
    following, previous = np.full(size, size, whole), np.full(size, -1, whole)
    following[by_char[:-1][same]] = by_char[1:][same]
    previous[by_char[1:][same]] = by_char[:-1][same]

    shared = np.full(size + 1, -1, whole)
    shared[0] = shared[size] = 0
    starts, ends = np.array([0], whole), np.array([size], whole)
    for level in range(least):
        sizes = ends - starts
        before = (np.cumsum(sizes) - sizes).astype(whole)
        rows = np.repeat(starts - before, sizes)
        rows += np.arange(len(rows), dtype=whole)
        first = rows[previous[rows] < np.repeat(starts, sizes)]
        last = rows[following[rows] >= np.repeat(ends, sizes)]
        # the extended intervals are disjoint, so their sorted starts and ends belong together
        starts, ends = np.sort(extended[first]), np.sort(extended[last]) + 1
        new = shared[ends] < 0
        shared[ends[new]] = level
        if level == 0:
            new |= ends == size
        starts, ends = starts[new], ends[new]
        if not len(starts):
            break
    return shared[:size]


def equal_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """For each start in the ring, the number of the group of equal substrings of ``length`` bytes."""
    order = suffix_order(text, length)
    return _ranks(order, shared_prefixes(text, order, length) >= 0)
