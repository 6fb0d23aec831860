"""Tables drawn for groups of customers against customers seated one by one."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm.pitman_yor import sample_tables


def one_by_one(customers: int, odds: float, discount: float, runs: int) -> np.ndarray:
    rng, tables = np.random.default_rng(1), np.ones(runs)
    for seated in range(1, customers):
        tables += rng.random(runs) < odds / (odds + seated - discount * tables)
    return tables


@pytest.mark.parametrize("odds", [0.01, 1.0, 19.9, 20.1, 500.0])
@pytest.mark.parametrize("customers, discount", [(2, 0.5), (17, 0.8), (300, 0.8), (5000, 0.1)])
def test_tables_as_if_seated_one_by_one(customers, discount, odds):
    runs = 20000
    expected = one_by_one(customers, odds, discount, runs)
    found = sample_tables(np.full(runs, customers), np.full(runs, odds), discount, np.random.default_rng(2))
    spread = expected.std()
    assert abs(found.mean() - expected.mean()) <= 5 * spread * (2 / runs) ** 0.5 + 0.002 * expected.mean()
    assert abs(found.std() - spread) <= 0.05 * spread + 0.01


def test_few_and_no_customers():
    found = sample_tables(np.array([0, 1, 3]), np.array([5.0, 5.0, 1e12]), 0.5, np.random.default_rng(3))
    assert found.tolist() == [0, 1, 3]
    assert len(sample_tables(np.empty(0), np.empty(0), 0.5, np.random.default_rng(3))) == 0
