"""Hard negatives against a comparison of all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def all_pairs(rows: list[tuple], is_anchor) -> set[tuple]:
    """The definition, written as loops."""
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, label, a in [r for r in usable if is_anchor(r[0])]:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, other, b in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clustered vectors with ties, repeated rows, and rows that take no part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.15) for _ in range(40)] for _ in range(4)]
    vectors = [(i, i % 4 if i % 9 else (i + 1) % 4, [round(c + rng.gauss(0, 0.06), 4) for c in centres[i % 4]]) for i in range(400)]
    vectors += [(1000 + i, i % 2, vectors[20][2]) for i in range(60)]  # one common vector under two labels
    vectors += [vectors[7], vectors[7], (2000, None, vectors[0][2]), (2010, 1, None), (2020, 1, [0.5, None]), (2030, 1, [math.inf] * 40),
                (2040, 1, [math.nan] * 40), (None, 1, vectors[0][2]), (2050, 1, []), (2060, 2, [0.5, 0.25]), (2070, 3, [900.0] * 40)]
    return [(*v, "clash") for v in vectors]


@pytest.mark.parametrize("block_rows, at_once", [(8192, 20_000), (50, 15)])
def test_all_pairs(spark, rows, monkeypatch, block_rows, at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # single precision, as the table holds it
    held = [tuple(r) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 500
    assert set(map(tuple, found)) == all_pairs(held, lambda i: i % 10 == 0)


def test_nothing_to_find(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("label = 1"), F.lit(True)).count() == 0
