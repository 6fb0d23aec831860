"""Reviews of postings and reserves against results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerflow.operators import review

PROVISION, COST = review.PROVISION, review.COST
PROJECTS = ([(1, "P1"), (2, "P2")], "project_id long, project_number string")
ITEMS = """expenditure_item_id long, project_id long, org_id long, task_id long, expenditure_type string, transaction_source string,
    attribute9 string, orig_transaction_reference string, raw_cost decimal(18,2), attribute1 string, expenditure_item_date timestamp_ntz"""
STAGED = """orig_transaction_reference long, project_id long, transaction_source string, batch_name string, expenditure_type string,
    status string, raw_cost decimal(18,2), attribute10 string, expenditure_item_date timestamp_ntz"""
JANUARY, MARCH = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 3, 1)


def item(key, reference, cost, stamped="P1", batch="B", project=1):
    return (key, project, 1, 1, "Reserve", PROVISION, batch, reference, cost and D(cost), stamped, MARCH)


def test_posting_reconciliation_names_each_difference(spark):
    items = spark.createDataFrame([
        item(10, "1", "5.00"), item(10, "1", "5.00"),  # delivered twice, one posting
        item(11, "2", "1.00"), item(12, "2", "2.00"), item(13, "3", "4.00"), item(14, "4", None),
        item(15, None, "7.00"), item(16, "1", "8.00", stamped=None, batch="other"),
    ], ITEMS)
    row = lambda key, status, cost: (key, 1, PROVISION, "B", "Reserve", status, D(cost), cost, MARCH)
    staged = spark.createDataFrame([
        row(1, "CREATED", "5.00"), row(2, "CREATED", "3.00"), row(3, "READY", "4.00"), row(4, "CREATED", "4.00"),
        row(5, "CREATED", "1.00"), row(6, "ERROR", "1.00"),
    ], STAGED)
    found = review.posting_reconciliation(staged, items, spark.createDataFrame(*PROJECTS)).collect()
    assert {(r.orig_transaction_reference, r.expenditure_item_id, r.n_items, r.posted_amount, r.result) for r in found} == {
        (1, 10, 1, D("5.00"), "MATCHED"), (2, 12, 2, D("3.00"), "POSTED_TWICE"), (3, 13, 1, D("4.00"), "NOT_CONFIRMED"),
        (4, 14, 1, None, "AMOUNT_DIFFERS"), (5, None, 0, None, "NOT_POSTED"),
        (None, 15, 1, D("7.00"), "UNKNOWN"), (None, 16, 1, D("8.00"), "MANUAL")}
    assert len(found) == 7


def test_rollforward_rounds_once_and_carries_balances(spark):
    row = lambda key, source, kind, cost, text, day: (key, 1, source, "B", kind, "CREATED", D(cost), text, day)
    staged = spark.createDataFrame([
        row(1, PROVISION, "Reserve", "0", "0.004", JANUARY), row(2, PROVISION, "Reserve", "0", "0.004", JANUARY),
        row(3, PROVISION, "Reserve", "0", "", JANUARY), row(4, COST, review.CHARGE, "2.50", "x", MARCH),
        row(5, COST, "Warranty Offset", "-2.50", "x", MARCH),
    ], STAGED)
    items = spark.createDataFrame([item(1, None, "10.00", stamped=None), item(2, None, "99.00")], ITEMS)
    found = review.reserve_rollforward(staged, items, spark.createDataFrame(*PROJECTS)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        (1, dt.date(2024, 1, 1), D("0.00"), D("0.01"), D("0.00"), D("0.00"), D("0.01"), 1),
        (1, dt.date(2024, 3, 1), D("0.01"), D("0.00"), D("10.00"), D("2.50"), D("7.51"), 0)]
