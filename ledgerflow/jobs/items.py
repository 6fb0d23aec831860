"""Expenditure item jobs: loading, dates and the per-item lookups of the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.common import context, run_folder, tables
from ledgerflow.operators import enrichment as E
from ledgerflow.operators import items as I
from ledgerflow.sinks import write_table
from ledgerflow.sources.tables import item_cost_lines, unique_items

# Without dates from the caller, every item is in range.
FIRST_DAY = dt.date.min
LAST_DAY = dt.date.max - dt.timedelta(days=1)  # the range ends before the day after


def _items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return unique_items(tables(spark, data_dir).expenditure_items.select(*columns))


def expenditure_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items once per id with their cost-line count and usability issue; writes items and quarantine."""
    loaded = I.expenditure_items_load(tables(spark, data_dir).expenditure_items)
    folder = run_folder(spark, "expenditure_items_load")
    written = write_table(loaded, folder, "checked_items")
    write_table(written.where(F.col("issue").isNull()).drop("issue", "n_cost_lines"), folder, "expenditure_items")
    write_table(written.where(F.col("issue").isNotNull()), folder, "quarantine")
    return written.select("expenditure_item_id", "project_id", "n_cost_lines", "issue")


def item_date_range(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                    date_to: dt.date | None = LAST_DAY) -> DataFrame:
    """Items dated within an inclusive range of calendar days."""
    return I.item_date_range(tables(spark, data_dir).expenditure_items, date_from, date_to)


def week_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Sunday on or after each item date, keeping the time of day."""
    return I.item_week_ending(tables(spark, data_dir).expenditure_items)


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting period and report date labels of each item date."""
    return I.item_date_labels(tables(spark, data_dir).expenditure_items)


def item_job_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job name of each expenditure item (NULL when the job id names no single job)."""
    t = tables(spark, data_dir)
    return E.with_job_name(_items(spark, data_dir, "expenditure_item_id", "job_id"), t.ref_codes).select(
        "expenditure_item_id", "job_name"
    )


def cost_error_description(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Description of each item's cost distribution rejection code, from codes active on the run day."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "cost_dist_rejection_code")
    return E.with_cost_error(items, t.lookups, context(**ctx)).select("expenditure_item_id", "cost_error")


def item_task_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task number of each expenditure item, looked up over every project's tasks."""
    t = tables(spark, data_dir)
    return E.with_task_number(_items(spark, data_dir, "expenditure_item_id", "task_id"), t.projects).select(
        "expenditure_item_id", "task_number"
    )


def item_number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory item number of each expenditure item, by item and the item's operating unit."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "inventory_item_id", "org_id")
    return E.with_item_number(items, t.ref_codes).select("expenditure_item_id", "item_number")


def item_wip_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-in-process resource code of each expenditure item."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "wip_resource_id")
    return E.with_wip_resource(items, t.ref_codes).select("expenditure_item_id", "wip_resource")


def item_po_line_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase order line number of each expenditure item, as text."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "po_line_id")
    return E.with_po_line_number(items, t.ref_codes).select("expenditure_item_id", "po_line_number")


def incurred_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name of the person who incurred each item (NULL when the person has several rows)."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "incurred_by_person_id")
    return E.with_person_name(items, t.people).select("expenditure_item_id", "person_name")


def item_party_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person (linkage ST, OT, PJ) or supplier named on each expenditure item."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "incurred_by_person_id", "vendor_id",
                   "system_linkage_function")
    return E.with_party_name(items, t.people, t.ref_codes).select("expenditure_item_id", "party_name")


def cost_line_po_number(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Order number behind each receipt or inventory cost line."""
    t = tables(spark, data_dir)
    items = _items(spark, data_dir, "expenditure_item_id", "transaction_source", "cost_lines")
    lines = item_cost_lines(items, "expenditure_item_id", "transaction_source")
    return E.with_po_number(lines, t.ref_codes, context(**ctx)).select("expenditure_item_id", "line_num", "po_number")


def account_code_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyphen-joined segments of each cost line's debit and credit account."""
    t = tables(spark, data_dir)
    lines = item_cost_lines(_items(spark, data_dir, "expenditure_item_id", "cost_lines"), "expenditure_item_id")
    lines = E.with_account_string(lines, t.gl_accounts, "dr_code_combination_id", "debit_code_combination")
    lines = E.with_account_string(lines, t.gl_accounts, "cr_code_combination_id", "credit_code_combination")
    return lines.select("expenditure_item_id", "line_num", "debit_code_combination", "credit_code_combination")


def item_person_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the person who incurred each item, as it was on the item's day."""
    t = tables(spark, data_dir)
    return E.person_name_on_date(t.expenditure_items, t.people)
