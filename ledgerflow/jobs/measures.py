"""The measures of the reserve formula and of the cost job, per project or posting key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.common import context, run_folder, tables
from ledgerflow.operators import measures as M
from ledgerflow.sources.item_store import store_items


def latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest baselined budget versions per project and budget type; ties kept."""
    return M.latest_baseline(tables(spark, data_dir).budget_versions).select(
        "budget_version_id", "project_id", "budget_type_code", "version_number"
    )


def cost_budget(spark: SparkSession, data_dir: str, task_number: str = "14001-WCP") -> DataFrame:
    """Warranty cost budget per project with a warranty task."""
    t = tables(spark, data_dir)
    return M.cost_budget(t.budget_versions, t.projects, task_number)


def revenue_budget(spark: SparkSession, data_dir: str, budget_type: str = "AR") -> DataFrame:
    """Header revenue of the latest baselined revenue versions per project."""
    return M.revenue_budget(tables(spark, data_dir).budget_versions, budget_type)


def revenue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each distinct draft revenue."""
    return M.revenue_status(tables(spark, data_dir).draft_revenues)


def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to date per project from released or accepted drafts."""
    t = tables(spark, data_dir)
    return M.project_revenue(t.draft_revenues, t.lookups)


def countable_invoices(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Invoices whose revenue counts, one row per invoice and matching source row."""
    t = tables(spark, data_dir)
    df = M.countable_invoices(t.invoices, t.ref_codes, t.lookups, context(**ctx))
    return df.select("customer_trx_id", "org_id", "project_number", "source_name")


def invoice_revenue(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """REV amounts of countable invoices per (org, project number)."""
    t = tables(spark, data_dir)
    return M.invoice_revenue(t.invoices, t.ref_codes, t.lookups, context(**ctx))


def subproject_revenue(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Revenue of each project's child projects, each under its own org."""
    t = tables(spark, data_dir)
    c = context(**ctx)
    return M.subproject_revenue(
        t.projects, M.project_revenue(t.draft_revenues, t.lookups), M.invoice_revenue(t.invoices, t.ref_codes, t.lookups, c)
    )


def manual_reserve_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items booked by hand (not stamped with their project number by the posting job)."""
    t = tables(spark, data_dir)
    return M.manual_reserve_items(t.expenditure_items, t.projects)


def accumulated_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve already booked per posting key, with the unreadable-history flag."""
    t = tables(spark, data_dir)
    return M.accumulated_reserve(t.interface_rows, t.expenditure_items, t.projects)


def booked_reserve_by_period(spark: SparkSession, data_dir: str, source: str = "Warranty Provision") -> DataFrame:
    """Booked reserve per project and accounting period from created provision postings."""
    return M.booked_reserve_by_period(tables(spark, data_dir).interface_rows, source)


def cost_reclass_history(spark: SparkSession, data_dir: str, source: str = "Warranty Cost") -> DataFrame:
    """Warranty cost already moved by created cost postings, per project and accounting period."""
    return M.cost_reclass_history(tables(spark, data_dir).interface_rows, source)


def project_cost_total(spark: SparkSession, data_dir: str, source: str = "Warranty Cost",
                       first_type: str = "Warranty Charge") -> DataFrame:
    """Project cost not yet reclassified by the cost job."""
    return M.project_cost_total(tables(spark, data_dir).expenditure_items, source, first_type)


def stored_items_cost_total(spark: SparkSession, data_dir: str, table: str | None = None, **types: str) -> DataFrame:
    """Project cost not yet reclassified, from items stored in buckets of their id.

    ``table`` names a catalog table that ``store_items`` has filled. Without
    one, the given items are stored for this run alone.
    """
    given = tables(spark, data_dir)
    if table is not None:
        return project_cost_total(spark, given.replace(expenditure_items=spark.table(table)), **types)
    name = f"expenditure_items_{uuid.uuid4().hex}"
    stored = store_items(given.expenditure_items, name, path=f"{run_folder(spark, 'item_store')}/items")
    spark.sql(f"DROP TABLE {name}")  # only its name; the files have a path of their own and stay
    return project_cost_total(spark, given.replace(expenditure_items=stored), **types)
