"""Program totals against a walk from every project, on hierarchies made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerflow.operators.programs import program_totals

SCHEMA = "project_id long, project_number string, parent_project_number string"


def walk(projects: list[tuple], start: tuple) -> set[int]:
    seen, waiting = {start[0]}, [start]
    while waiting:
        _, number, _ = waiting.pop()
        for child in projects:
            if number is not None and child[2] == number and child[0] not in seen:
                seen.add(child[0])
                waiting.append(child)
    return seen


def shuffled(rng: random.Random, n: int, numbers: int) -> list[tuple]:
    return [(i, f"N{rng.randrange(numbers)}", rng.choice([None, "unknown", *[f"N{rng.randrange(numbers)}"] * 6])) for i in range(n)]


CASES = {
    "chain": [(i, f"N{i}", f"N{i - 1}") for i in range(1, 40)],
    "circle with branches": [(i, f"N{i}", f"N{(i + 1) % 7}") for i in range(7)] + [(i, f"N{i}", f"N{i // 3}") for i in range(7, 40)],
    "a project under itself": [(1, "A", "A"), (2, "B", "A"), (3, None, "B")],
    "diamond": [(1, "R", None), (2, "X", "R"), (3, "Y", "R"), (4, "D", "X"), (5, "D", "Y"), (6, "E", "D"), (7, "F", "E")],
    "circle through a shared number": [(1, "D", "E"), (2, "D", None), (3, "E", "D"), (4, "F", "E"), (5, "G", "D")],
    "no links": [(1, "A", None), (2, "B", "x")],
    "unique numbers at random": [(i, f"N{i}", f"N{random.Random(i).randrange(60)}") for i in range(60)],
    "shared numbers at random": shuffled(random.Random(7), 60, 45),
}


@pytest.mark.parametrize("name", CASES)
def test_programs(spark, name):
    projects = CASES[name]
    values = spark.createDataFrame([(p[0], 1, 3 ** (i % 30)) for i, p in enumerate(projects)], "project_id long, n long, cost long")
    found = program_totals(spark.createDataFrame(projects, SCHEMA), values, ["n", "cost"]).collect()
    cost = {p[0]: 3 ** (i % 30) for i, p in enumerate(projects)}
    below = {p[0]: walk(projects, p) for p in projects}
    assert len(found) == len(projects)
    assert {r["project_id"]: (r["n"], r["cost"]) for r in found} == {p: (len(b), sum(cost[c] for c in b)) for p, b in below.items()}
