"""The posting cycle and restarts: committed tables, catalog input, and no posting made twice."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.jobs import postings
from ledgerflow.jobs.common import tables
from ledgerflow.sources.tables import Tables

CTX = RunContext()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "current")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_catalog_tables_are_read_like_files(spark, sf_small):
    schema = f"ledger_{uuid.uuid4().hex[:8]}"
    spark.sql(f"create database {schema}")
    for name in ("projects", "ref_codes", "lookups", "budget_versions", "draft_revenues", "invoices", "expenditure_items", "interface_rows", "run_requests"):
        spark.sql(f"create table {schema}.{name} using parquet location '{os.path.join(sf_small, name)}.parquet'")
    given = Tables(spark, catalog=schema)
    assert rows(postings.project_reserve_today(spark, given)) == rows(postings.project_reserve_today(spark, sf_small))
    assert rows(postings.posting_cycle(spark, given)) == rows(postings.posting_cycle(spark, sf_small))
    spark.sql(f"drop database {schema} cascade")


def posted(spark, exported):
    """The items that an import makes of exported rows, made up for the test."""
    return exported.select(
        F.col("orig_transaction_reference").cast("string").alias("orig_transaction_reference"), "transaction_source",
        F.col("batch_name").alias("attribute9"), (F.col("orig_transaction_reference") + 10**12).alias("expenditure_item_id"),
        F.lit(1).cast("long").alias("expenditure_id"))
