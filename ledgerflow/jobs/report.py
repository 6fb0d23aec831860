"""The expenditure report and its XML rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.columns import parse_day_month_year
from ledgerflow.jobs.common import context, run_folder, tables
from ledgerflow.jobs.items import FIRST_DAY, LAST_DAY
from ledgerflow.operators.enrichment import with_supplier_name
from ledgerflow.plans import report as RP
from ledgerflow.plans.provision import ProjectFilters
from ledgerflow.sinks import write_document, write_table
from ledgerflow.sources.tables import Tables

LINE_COLUMNS = ["expenditure_item_id", "line_num", "project_id", "amount", "burdened_cost"]


def _scope(project_number, project_type, unit, date_from, date_to):
    """Filters and range; dates may be given as dates or as text such as 06-MAR-25."""
    rng = RP.ReportRange(parse_day_month_year(date_from), parse_day_month_year(date_to))
    return ProjectFilters(project_number, project_type, unit), rng


def _with_vendor(lines: DataFrame, t: Tables) -> DataFrame:
    named = with_supplier_name(lines.select(*LINE_COLUMNS, "vendor_id"), t.ref_codes, "vendor_name")
    return named.select(*LINE_COLUMNS, "vendor_name")


def report_direct_lines(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                        date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                        project_type: str | None = None, unit: str | None = None) -> DataFrame:
    """Raw cost lines of the selected projects' items in the range."""
    f, r = _scope(project_number, project_type, unit, date_from, date_to)
    t = tables(spark, data_dir)
    return _with_vendor(RP.report_direct_lines(t, f, r), t)


def report_child_lines(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                       date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                       project_type: str | None = None, unit: str | None = None) -> DataFrame:
    """Raw cost lines of the child projects of selected parents with items in the range."""
    f, r = _scope(project_number, project_type, unit, date_from, date_to)
    t = tables(spark, data_dir)
    return _with_vendor(RP.report_child_lines(t, f, r), t)


def report_union(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                 date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                 project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """Distinct union of enriched direct and child lines (three of its 28 columns shown)."""
    t = tables(spark, data_dir)
    f, r = _scope(project_number, project_type, unit, date_from, date_to)
    direct, child = (lines(t, f, r, nested=True) for lines in (RP.report_direct_lines, RP.report_child_lines))
    union = RP.report_union(direct, child, t, context(**ctx))
    return union.select("expenditure_item_id", "project_number", "cost_amount")


def _report(spark, data_dir, date_from, date_to, project_number, project_type, unit, **ctx) -> DataFrame:
    f, r = _scope(project_number, project_type, unit, date_from, date_to)
    return RP.expenditure_report(tables(spark, data_dir), context(**ctx), f, r)


def expenditure_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                       date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                       project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """The 28-column report; writes the rows and the XML document."""
    report = _report(spark, data_dir, date_from, date_to, project_number, project_type, unit, **ctx)
    folder = run_folder(spark, "expenditure_report")
    written = write_table(report, folder, "report")
    _write_xml(spark, written, folder)
    return written


def _write_xml(spark: SparkSession, written: DataFrame, folder: str) -> str:
    """The report as one XML document, compressed as its tags outweigh its values: head, one record line per row, tail."""
    records = RP.report_xml_records(written).select("record")
    return write_document(spark, RP.xml_head(), records, RP.xml_tail(), folder, "report_xml", "gzip")


def report_totals(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                  date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                  project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """Per project and currency, the number of distinct report rows and their summed cost amount."""
    report = _report(spark, data_dir, date_from, date_to, project_number, project_type, unit, **ctx)
    return RP.report_totals(report)


def expenditure_report_xml(spark: SparkSession, data_dir: str, date_from: dt.date | None = FIRST_DAY,
                           date_to: dt.date | None = LAST_DAY, project_number: str | None = None,
                           project_type: str | None = None, unit: str | None = None, **ctx) -> DataFrame:
    """The report as the lines of one XML document (part, expenditure_item_id, line); writes it."""
    report = _report(spark, data_dir, date_from, date_to, project_number, project_type, unit, **ctx)
    folder = run_folder(spark, "expenditure_report_xml")
    written = write_table(report, folder, "report")
    _write_xml(spark, written, folder)
    return RP.report_xml_document(written)
