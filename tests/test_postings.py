"""Properties of the posting runs over the tables: balanced pairs, unique references, exact reserves."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from ledgerflow.context import RunContext
from ledgerflow.jobs.common import tables
from ledgerflow.operators.measures import project_cost_total
from ledgerflow.plans import provision as PV
from ledgerflow.streaming.cost_totals import streaming_cost_totals
from tests.test_functions import exact_reserve

FOLDERS = ["sf_small", "odd_dir"]


def _error_refs(rows):
    """Highest ERROR reference per posting key of the interface rows before the run."""
    top = {}
    for r in rows:
        if r["status"] == "ERROR":
            key = (r["org_id"], r["project_id"], r["task_id"], r["expenditure_type"], r["transaction_source"])
            top[key] = max(top.get(key, r["orig_transaction_reference"]), r["orig_transaction_reference"])
    return top


@pytest.mark.parametrize("folder", FOLDERS)
def test_provision_reserves_follow_the_formula_and_rules(spark, request, folder):
    t = tables(spark, request.getfixturevalue(folder))
    ctx = RunContext()
    before = [r.asDict() for r in t.interface_rows.collect()]
    run = PV.warranty_provision_run(t, ctx)
    outcomes = [r.asDict() for r in run.outcomes.collect()]
    assert Counter(r["project_id"] for r in outcomes).most_common(1)[0][1] == 1
    seen = Counter(r["outcome"] for r in outcomes)
    assert seen["POST"] > 0
    for r in outcomes:
        if r["outcome"] == "NO_TASK":
            assert r["cost_budget"] is None and r["reserve"] is None
            continue
        if r["outcome"] == "NO_COST_BUDGET":
            assert r["cost_budget"] == 0
            continue
        assert r["cost_budget"] != 0
        if r["outcome"] == "NO_REVENUE_BUDGET":
            assert r["revenue_budget"] == 0
            continue
        assert r["revenue_budget"] != 0
        if r["outcome"] == "BAD_HISTORY":
            assert r["reserve"] is None
            continue
        expected = exact_reserve(r["cost_budget"], r["revenue_budget"], r["revenue_to_date"], r["booked_reserve"])
        assert r["reserve"] == expected
        assert r["outcome"] == ("ZERO_RESERVE" if expected == 0 else "POST")
        assert (r["orig_transaction_reference"] is not None) == (r["outcome"] == "POST")

    snapshot = run.interface_rows.collect()
    assert max(Counter(r["orig_transaction_reference"] for r in snapshot).values()) == 1
    assert len(snapshot) == len(before) + sum(1 for r in outcomes if r["outcome"] == "POST" and not r["is_retry"])
    old = {r["orig_transaction_reference"]: r for r in before}
    for r in outcomes:
        if r["outcome"] == "POST" and r["is_retry"]:
            first = old[r["orig_transaction_reference"]]
            assert first["status"] == "ERROR" and first["transaction_source"] == "Warranty Provision"
            now = next(s for s in snapshot if s["orig_transaction_reference"] == r["orig_transaction_reference"])
            assert now["status"] == "ELIGIBLE" and now["creation_date"] == first["creation_date"]
            assert now["raw_cost"] == r["reserve"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rerun_after_clean_import_posts_nothing_new(spark, request, folder):
    t = tables(spark, request.getfixturevalue(folder))
    check = PV.reserve_rerun_check(t, RunContext()).collect()
    assert any(r["first_reserve"] != 0 for r in check)
    assert all(abs(r["second_reserve"]) <= Decimal("0.01") for r in check if r["second_reserve"] is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_streaming_totals_equal_the_batch_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    streamed = {r["project_id"]: r["total"] for r in streaming_cost_totals(spark, data_dir).collect()}
    batch = {r["project_id"]: r["total"]
             for r in project_cost_total(tables(spark, data_dir).expenditure_items, "Warranty Cost",
                                         "Warranty Charge").collect()}
    assert streamed == batch
