"""Seating and prediction of a two-level Pitman-Yor word model, in numpy.

Every context is a restaurant whose customers are the words seen in it. Each of
its tables sends one customer to the restaurant of all words, which the
contexts share as their parent; its own tables draw from a uniform base over
the known words and one more type for all unknown ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRENGTH = 1.0


@dataclass
class Totals:
    """Sums over all words and contexts: customers, their tables, tables of the parent, types, and the two discounts."""

    customers: float
    tables: float
    parent_tables: float
    types: float
    discount: float
    parent_discount: float


def sample_tables(customers: np.ndarray, odds: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers.

    With t tables and n customers seated, the next one opens a table with odds
    ``odds`` to n - discount * t. The first customers are seated one by one.
    Later ones come in groups of a sixteenth of those seated, over which that
    chance hardly changes: a group opens tables with the chance at its middle.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = max(1, seated // 16)
        arriving = np.minimum(group, customers[left] - seated)
        a, middle = odds[left], (arriving - 1) / 2
        free = seated - discount * tables[left]
        opened = middle * a / (a + free)  # by the middle of the group
        free = free + middle - discount * opened
        tables[left] += rng.binomial(arriving.astype(np.int64), a / (a + free))
        seated += group
        left = left[customers[left] > seated]
    return tables


class WordRange:
    """The words of one hash range: for each seen pair of word and context its customers.

    ``keys`` are sorted word hashes, ``context`` the number of each pair's
    context among the ``contexts`` ones that occur with these words.
    """

    def __init__(self, keys: np.ndarray, context: np.ndarray, customers: np.ndarray, contexts: int):
        self.seen = customers > 0
        self.customers = customers[self.seen].astype(np.float64)
        self.context, self.contexts = context.astype(np.int64), contexts
        self.word_of_key = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        self.words = int(self.word_of_key[-1]) + 1 if len(keys) else 0
        self.word, self.place = self.word_of_key[self.seen], self.context[self.seen]
        self.count = np.bincount(self.word, self.customers, self.words)
        self.seed = int(keys[0] & np.uint64(0xFFFFFFFF)) if len(keys) else 0

    def by_context(self, values: np.ndarray) -> np.ndarray:
        """Sums of the seen pairs' values for each context."""
        return np.bincount(self.place, values, self.contexts)

    def sums(self, tables: np.ndarray, parent: np.ndarray) -> list[float]:
        """This range's part of the totals; the last four count pairs and words with one and with two customers."""
        arrivals = np.bincount(self.word, tables, self.words)
        return [float(x) for x in (
            self.customers.sum(), tables.sum(), parent.sum(), (self.count > 0).sum(), (self.customers == 1).sum(),
            (self.customers == 2).sum(), (arrivals == 1).sum(), (arrivals == 2).sum())]

    def parent_chance(self, tables: np.ndarray, parent: np.ndarray, now: Totals) -> np.ndarray:
        """Probability of each word in the parent restaurant."""
        arrivals = np.bincount(self.word, tables, self.words)
        all_arrivals = now.tables + STRENGTH
        new = (STRENGTH + now.parent_discount * now.parent_tables) / all_arrivals
        return (arrivals - now.parent_discount * parent) / all_arrivals + new / (now.types + 1)

    def sample(
        self, history: list[Totals], customers: np.ndarray | None, seated: list[np.ndarray], keep: int = 0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables by pair and by word after one Gibbs sweep for each entry of ``history`` (but the last, if ``keep``).

        Entry i holds the totals after i sweeps, and ``seated[i]`` each
        context's tables in the whole corpus then, so each sweep sees those of
        the one before; ``customers`` are each context's in the corpus. The
        third result is the chance of each key in its context, averaged over
        the last ``keep`` sweeps.
        """
        tables, parent = np.ones(len(self.customers)), (self.count > 0).astype(np.float64)
        chance = np.zeros(len(self.context))
        sweeps = len(history) - 1 if keep else len(history)
        for i, now in enumerate(history[:sweeps]):
            rng = np.random.default_rng([self.seed, i])
            parent_chance = self.parent_chance(tables, parent, now)
            odds = (STRENGTH + now.discount * seated[i][self.place]) * parent_chance[self.word]
            tables = sample_tables(self.customers, odds, now.discount, rng)
            odds = np.full(self.words, (STRENGTH + now.parent_discount * now.parent_tables) / (now.types + 1))
            parent = sample_tables(np.bincount(self.word, tables, self.words), odds, now.parent_discount, rng)
            if keep and i >= sweeps - keep:
                after = history[i + 1]
                size = customers[self.context] + STRENGTH
                own = np.zeros(len(self.context))
                own[self.seen] = self.customers - after.discount * tables
                new = (STRENGTH + after.discount * seated[i + 1][self.context]) / size
                chance += (own / size + new * self.parent_chance(tables, parent, after)[self.word_of_key]) / keep
        return tables, parent, chance
