"""Items stored by id give the same results without a shuffle of their own; names valid on an item's day."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest

from ledgerflow.jobs.common import tables
from ledgerflow.jobs.measures import project_cost_total, stored_items_cost_total
from ledgerflow.operators.enrichment import person_name_on_date
from ledgerflow.operators.measures import project_cost_total as cost_total
from ledgerflow.sources.item_store import store_items
from tests.test_plans import plan_text


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_stored_items_give_the_same_totals(spark, request, name):
    data_dir = request.getfixturevalue(name)
    assert Counter(stored_items_cost_total(spark, data_dir).collect()) == Counter(project_cost_total(spark, data_dir).collect())


def test_items_are_not_shuffled_again(spark, sf_small, tmp_path):
    items, table = tables(spark, sf_small).expenditure_items, f"items_{uuid.uuid4().hex}"
    shuffles = lambda df: re.findall(r"Arguments: hashpartitioning\((\w+)#", plan_text(df))
    try:
        store_items(items.where("expenditure_item_id % 2 = 0"), table, path=str(tmp_path / "items"))
        stored = store_items(items, table)  # a later delivery that repeats half of the items
        found = cost_total(stored, "Warranty Cost", "Warranty Charge")
        assert shuffles(cost_total(items, "Warranty Cost", "Warranty Charge")) == ["expenditure_item_id", "project_id"]
        assert shuffles(found) == ["project_id"]
        assert Counter(stored_items_cost_total(spark, sf_small, table=table).collect()) == Counter(project_cost_total(spark, sf_small).collect())
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_person_has_the_name_of_the_day(spark):
    people = spark.sql("""select * from values (1L, timestamp_ntz '2024-01-01 00:00:00', 'Ada Old'),
        (1L, timestamp_ntz '2024-06-01 00:00:00', 'Ada New'), (1L, timestamp_ntz '2024-06-01 00:00:00', 'Ada New')
        as people(person_id, effective_start_date, full_name)""")  # made-up persons
    items = spark.sql("""select * from values (1L, 1L, timestamp_ntz '2023-12-31 23:00:00'), (2L, 1L, timestamp_ntz '2024-05-31 23:59:59'),
        (3L, 1L, timestamp_ntz '2024-06-01 00:00:00'), (3L, 1L, timestamp_ntz '2024-06-01 00:00:00'), (4L, 2L, timestamp_ntz '2024-07-01 00:00:00'),
        (5L, null, timestamp_ntz '2024-07-01 00:00:00') as items(expenditure_item_id, incurred_by_person_id, expenditure_item_date)""")
    found = sorted(person_name_on_date(items, people).collect())
    assert [tuple(r) for r in found] == [(1, None), (2, "Ada Old"), (3, "Ada New"), (4, None), (5, None)]
