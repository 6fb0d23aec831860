"""Compact windows: every long subsequence of a text, grouped by which element has its minimum hash.

For one hash function, the subsequences whose minimum lies at position p are
those that hold p and stay within its window, the longest run in which nothing
is smaller. The Cartesian tree of the hashes has one node, and so one window,
for each position. Only windows of at least ``width`` elements are made; their
positions are the minima of the runs of that width.
"""

from __future__ import annotations

import numpy as np

FUNCTIONS = 8  # their numbers take three bits of a key
WINDOW = np.dtype([("key", "<u8"), ("doc", "<i8"), ("place", "<u4"), ("left", "<u4"), ("right", "<u4")])
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _run_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _neighbours(values: list[int]) -> tuple[list[int], list[int]]:
    """Index of the nearest smaller value on each side, by the stack that builds a Cartesian tree."""
    before, after, stack = [0] * len(values), [len(values) - 1] * len(values), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            after[stack.pop()] = i
        before[i] = stack[-1] if stack else 0
        stack.append(i)
    return before, after


def compact_windows(hashes: np.ndarray, first: np.ndarray, docs: np.ndarray, width: int, functions: int = FUNCTIONS) -> np.ndarray:
    """Windows of several texts for the first ``functions`` hash functions, given their element hashes end to end.

    ``key`` is the minimum's hash with the number of the hash function in the
    lowest bits, ``place`` its position in the text, ``left`` and ``right`` how
    far the window reaches to both sides.
    """
    found = []
    size = np.diff(first)
    if not len(hashes) or size.max() < width:
        return np.empty(0, WINDOW)
    low = np.uint64((1 << max(20, int(len(hashes)).bit_length())) - 1)
    place = np.arange(len(hashes), dtype=np.uint64)
    whole = np.arange(len(hashes) - width + 1)
    owner = np.repeat(np.arange(len(size)), size)
    whole = owner[whole] == owner[whole + width - 1]
    edges = np.unique(first)
    for number, factor in enumerate(_FACTORS[:functions]):
        values = hashes * factor & ~low | place  # equal hashes: the first is the smaller
        least = _run_minima(values, width)[whole]
        at = np.unique((least[np.concatenate([[True], least[1:] != least[:-1]])] & low).astype(np.int64))
        # an edge before each text, and one at the end, are smaller than all else
        both = np.concatenate([edges, at])
        order = np.argsort(both * 2 + np.concatenate([np.zeros(len(edges), int), np.ones(len(at), int)]))
        both, is_edge = both[order], order < len(edges)
        before, after = _neighbours(np.where(is_edge, np.int64(-1), (values[np.minimum(both, len(values) - 1)] >> np.uint64(1)).astype(np.int64)).tolist())
        before, after = np.array(before), np.array(after)
        inner = ~is_edge
        out = np.empty(len(at), WINDOW)
        at = both[inner]
        out["key"] = hashes[at] * factor & ~np.uint64(7) | np.uint64(number)
        out["doc"], out["place"] = docs[owner[at]], at - first[owner[at]]
        out["left"] = at - both[before[inner]] - np.where(is_edge[before[inner]], 0, 1)
        out["right"] = both[after[inner]] - at - 1
        found.append(out)
    return np.concatenate(found)
