"""Expected values worked out by hand for rows that are easy to misread."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import amount_malformed, parse_amount
from ledgerflow.jobs import items as item_jobs
from ledgerflow.operators.measures import accumulated_reserve, booked_reserve_by_period
from ledgerflow.operators.projects import eligible_projects, project_selection
from ledgerflow.sinks import write_table
from ledgerflow.sources.tables import Tables


def test_amount_texts(spark):
    texts = [("1.005",), (" 12 ",), ("",), (None,), ("12a",), ("9" * 20,), ("9" * 30,), ("-.5",)]
    rows = spark.createDataFrame(texts, "t string").select(parse_amount("t").alias("amount"), amount_malformed("t").alias("bad"))
    assert [(r.amount, r.bad) for r in rows.collect()] == [
        (Decimal("1.01"), False), (Decimal("12.00"), False), (None, True), (Decimal("0.00"), False), (None, True),
        (None, True), (None, True), (Decimal("-0.50"), False)]


def test_booked_reserve_is_rounded_after_the_sum(spark, odd_dir):
    t = Tables(spark, odd_dir)
    one = t.interface_rows.limit(1).withColumns({"status": F.lit("CREATED"), "transaction_source": F.lit("Warranty Provision")})
    rows = one.withColumn("attribute10", F.explode(F.array(F.lit("0.004"), F.lit("0.004"))))
    booked = accumulated_reserve(rows, t.expenditure_items.limit(0), t.projects).collect()
    assert [(r.booked, r.bad_history) for r in booked] == [(Decimal("0.01"), False)]
    assert booked_reserve_by_period(rows).first().booked == Decimal("0.01")


def test_repeated_unit_rows_change_no_selection(spark, odd_dir):
    t = Tables(spark, odd_dir)
    ids = lambda df: sorted(r.project_id for r in df.select("project_id").collect())
    twice = t.ref_codes.unionByName(t.ref_codes.where("kind = 'OPERATING_UNIT'"))
    select = lambda codes: eligible_projects(t.projects, codes, t.lookups, "WARRANTY_PRJ_TYPES", RunContext())
    assert ids(select(twice)) == ids(select(t.ref_codes)) != []
    assert ids(project_selection(t.projects, twice)) == ids(project_selection(t.projects, t.ref_codes))


def test_items_of_any_date_are_in_the_default_range(spark, odd_dir, tmp_path):
    items = Tables(spark, odd_dir).expenditure_items.limit(1)
    later = items.withColumn("expenditure_item_date", F.lit(dt.datetime(2031, 5, 6, 7)).cast(dict(items.dtypes)["expenditure_item_date"]))
    write_table(later, str(tmp_path), "expenditure_items")
    assert item_jobs.item_date_range(spark, str(tmp_path)).count() == 1
    assert item_jobs.item_date_range(spark, str(tmp_path), None, None).count() == 0
