"""Scoring a block of vectors dimension by dimension, dropping rows as soon as their score cannot matter.

A block keeps its vectors by dimension. An anchor reads the dimensions in the
descending order of its own components' size, so that scores settle early.
After each few, the smallest and largest values of the dimensions left bound
what a row can still gain or lose, and rows that cannot reach the wanted range
of scores are dropped. What remains has exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

DIMENSIONS_AT_ONCE = 16


@dataclass
class Block:
    """Vectors by dimension, with the least and greatest value of each."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray  # dimensions x rows

    def __post_init__(self) -> None:
        self.lowest, self.highest = self.values.min(axis=1), self.values.max(axis=1)

    def scores_between(self, anchor: np.ndarray, rows: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose inner product with ``anchor`` is from low to high, and the products.

        Components that only one of the two vectors has count as zero.
        """
        size = min(len(anchor), len(self.values))
        order = np.argsort(-np.abs(anchor[:size]), kind="stable")
        ends = anchor[order] * self.lowest[order], anchor[order] * self.highest[order]
        gain = np.concatenate([np.cumsum(np.maximum(*ends)[::-1])[::-1], [0]])
        loss = np.concatenate([np.cumsum(np.minimum(*ends)[::-1])[::-1], [0]])
        values, score = self.values, np.zeros(len(self.ids))
        near = np.zeros(len(self.ids), bool)
        near[rows] = True
        rows = np.arange(len(self.ids))
        for start in range(0, max(size, 1), DIMENSIONS_AT_ONCE):
            if 4 * np.count_nonzero(near) < len(near):  # so few are left that copying their columns saves time
                rows, score, values, near = rows[near], score[near], values[:, near], near[near]
            part = order[start : start + DIMENSIONS_AT_ONCE]
            score += anchor[part] @ values[part]
            done = start + len(part)
            near &= (score + gain[done] >= low) & (score + loss[done] <= high)
        return rows[near], score[near]


class Best:
    """The best rows seen so far whose score is from low to high: higher scores first, ties by smaller id, no row twice."""

    def __init__(self, size: int, low: float = -math.inf, high: float = math.inf):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def needed(self) -> float:
        """The least score that can still enter."""
        return self.low if len(self.ids) < self.size else float(self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows that are given best first."""
        start, end = np.searchsorted(-scores, -self.high, side="left"), np.searchsorted(-scores, -self.needed, side="right")
        if start >= end:
            return
        new = _distinct(scores[start:end], ids[start:end])
        scores, ids = (np.concatenate([old, x[: self.size]]) for old, x in zip((self.scores, self.ids), new))
        self.scores, self.ids = (x[: self.size] for x in _distinct(*best_first(scores, ids)))


def best_first(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    return scores[order], ids[order]


def _distinct(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rows without repeated ones."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    return scores[new], ids[new]


def scan(block: Block, anchor: np.ndarray, rows: np.ndarray, wanted: Sequence[Best]) -> None:
    """Offer each of ``wanted`` the best of the block's ``rows`` by their inner product with ``anchor``."""
    if not len(rows) or not wanted:
        return
    low, high = min(b.needed for b in wanted), max(b.high for b in wanted)
    found, scores = block.scores_between(anchor, rows, low, high)
    scores, ids = best_first(scores, block.ids[found])
    for best in wanted:
        best.add(scores, ids)
