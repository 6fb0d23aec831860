"""Posting matches against a greedy loop, explained changes against their sum, and disabling requests against the job that reads them."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerflow.context import RunContext
from ledgerflow.jobs import accounts, review
from ledgerflow.jobs.common import tables
from ledgerflow.operators import audits, matching


def greedy(lost: list, free: list) -> dict:
    pairs = []
    for p in lost:
        for i in free:
            days = abs((i["expenditure_item_date"].date() - p["expenditure_item_date"].date()).days)
            same = all(p[c] is not None and p[c] == i[c] for c in matching.KEY)
            if same and None not in (p["raw_cost"], i["raw_cost"]) and days <= 31 and abs(i["raw_cost"] - p["raw_cost"]) <= abs(p["raw_cost"]) * D("0.05"):
                pairs.append((abs(i["raw_cost"] - p["raw_cost"]), days, p["orig_transaction_reference"], i["expenditure_item_id"], i["raw_cost"] - p["raw_cost"]))
    found, taken = {}, set()
    for _, days, reference, item, difference in sorted(pairs):
        if reference not in found and item not in taken:
            found[reference] = (item, difference, days)
            taken.add(item)
    return found


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_are_the_greedy_ones(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = tables(spark, data_dir)
    results = review.posting_reconciliation(spark, data_dir).collect()
    references = {r["orig_transaction_reference"] for r in results if r["result"] == "NOT_POSTED"}
    free = {r["expenditure_item_id"] for r in results if r["result"] in ("MANUAL", "UNKNOWN")}
    items = {r["expenditure_item_id"]: r for r in t.expenditure_items.drop("cost_lines").collect() if r["expenditure_item_id"] in free}
    lost = [r for r in t.interface_rows.collect() if r["orig_transaction_reference"] in references]
    expected = greedy(lost, list(items.values()))
    found = {r["orig_transaction_reference"]: tuple(r)[1:] for r in review.lost_posting_matches(spark, data_dir).collect()}
    assert found == {r: expected.get(r, (None, None, None)) for r in references}


def test_proposed_accounts_can_be_disabled(spark, sf_small):
    t, ctx = tables(spark, sf_small), RunContext()
    old = t.expenditure_items.where("expenditure_item_date < '2024-01-01'")
    dormant = audits.dormant_accounts(t.gl_accounts, t.gl_periods, old, ctx)
    given = t.replace(run_requests=audits.disabling_requests(dormant, ctx))
    outcomes = accounts.account_status_change(spark, given).collect()
    assert len(outcomes) == dormant.where("verdict = 'DISABLE'").count() > 0
    assert {r["outcome"] for r in outcomes} == {"APPLIED"}
