"""Expenditure report: 28-column cost detail of selected projects and their child projects.

Direct lines are the items of the selected projects; child lines are the items
of projects whose parent (``parent_project_number``) is selected and has an
item in the range. The union is enriched once and made distinct over the 28
output columns. Both branches read the same items, so the report scans items
once for the union of the two project sets; a project in both sets would give
identical rows that the distinct removes anyway.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import report_date_label
from ledgerflow.functions.lookups import exactly_one
from ledgerflow.operators import enrichment as E
from ledgerflow.operators.items import date_in_range
from ledgerflow.operators.projects import of_unit, operating_units, project_selection
from ledgerflow.plans.provision import ProjectFilters
from ledgerflow.sources.tables import Tables, project_tasks, ref_kind, unique_items

REPORT_COLUMNS = [
    "expenditure_item_id", "project_number", "gl_project_segment", "parent_project_number", "product_line",
    "task_number", "expenditure_item_date", "expenditure_type", "transaction_source", "quantity", "job_name",
    "raw_cost_rate", "supplier_name", "misc_credit_account", "currency", "cost_amount", "accounted_currency",
    "accounted_cost", "po_number", "po_line_number", "wip_resource", "item_number", "cost_dist_rejection_code",
    "cost_distributed_flag", "gl_period_name", "debit_code_combination", "credit_code_combination",
    "orig_transaction_reference",
]

# XML tag of each report column, in column order; every tag is upper case
# except Item_Number.
XML_TAGS = [c.upper() if c != "item_number" else "Item_Number" for c in REPORT_COLUMNS]

ITEM_COLUMNS = [
    "expenditure_item_id", "expenditure_id", "org_id", "project_id", "task_id", "expenditure_item_date",
    "expenditure_type", "transaction_source", "quantity", "raw_cost_rate", "acct_currency_code",
    "acct_burdened_cost", "system_linkage_function", "job_id", "vendor_id", "po_line_id", "wip_resource_id",
    "inventory_item_id", "cost_dist_rejection_code", "cost_distributed_flag", "orig_transaction_reference",
    "attribute6", "incurred_by_person_id", "cost_lines",
]

COST_LINE_COLUMNS = [
    "denom_currency_code", "burdened_cost", "system_reference2", "gl_period_name", "dr_code_combination_id", "cr_code_combination_id",
]

# What the keys of each kind of name start with: short, as every item sends several.
KEY_LETTERS = {
    "TASK": "T", "JOB": "J", "PERSON": "E", "SUPPLIER": "S", "PO_HEADER": "H", "PO_LINE": "L", "WIP_RESOURCE": "W",
    "INVENTORY_ITEM": "I", "COST_ERROR": "R", "ACCOUNT": "A", "PROJECT": "P",
}

# Most items that one task should spread, join and make distinct: it holds them several times over.
ITEMS_PER_TASK = 50_000


@dataclass(frozen=True)
class ReportRange:
    date_from: dt.date | None
    date_to: dt.date | None


def _items_in_range(items: DataFrame, rng: ReportRange) -> DataFrame:
    return items.where(date_in_range("expenditure_item_date", rng.date_from, rng.date_to))


def selected_projects(tables: Tables, filters: ProjectFilters) -> DataFrame:
    return project_selection(tables.projects, tables.ref_codes, filters.project_number, filters.project_type,
                             filters.unit).select("project_id", "project_number")


def child_projects(tables: Tables, filters: ProjectFilters, rng: ReportRange) -> DataFrame:
    """Projects whose parent is selected and has an item in range; children are filtered by unit only."""
    selected = selected_projects(tables, filters)
    with_items = selected.join(
        _items_in_range(tables.expenditure_items, rng).select("project_id").distinct(), "project_id", "left_semi"
    ).select(F.col("project_number").alias("parent_project_number"))
    units = operating_units(tables.ref_codes)
    children = tables.projects.join(units, "org_id").where(of_unit(filters.unit))
    return children.join(with_items, "parent_project_number", "left_semi").select("project_id")


def _lines(tables: Tables, project_ids: DataFrame, rng: ReportRange, nested: bool) -> DataFrame:
    """One row per cost line of the in-range items of ``project_ids``, re-delivered items once.

    With ``nested``, one row per delivery of an item with its lines in an
    array: nothing is shuffled to find re-delivered items, which the report
    removes anyway.
    """
    items = _items_of(tables, project_ids, rng)
    return _with_report_lines(items) if nested else _cost_lines(unique_items(items))


def _with_report_lines(items: DataFrame) -> DataFrame:
    """Items that have cost lines, with the columns of these that the report needs."""
    needed = F.transform("cost_lines", lambda line: F.struct(*[line[c].alias(c) for c in COST_LINE_COLUMNS]))
    return items.where(F.size("cost_lines") > 0).withColumn("cost_lines", needed)


def _items_of(tables: Tables, project_ids: DataFrame, rng: ReportRange) -> DataFrame:
    return _items_in_range(tables.expenditure_items, rng).select(*ITEM_COLUMNS).join(project_ids, "project_id", "left_semi")


def _cost_lines(items: DataFrame) -> DataFrame:
    return items.select(*[c for c in items.columns if c != "cost_lines"], F.inline("cost_lines"))


def report_direct_lines(tables: Tables, filters: ProjectFilters, rng: ReportRange, nested: bool = False) -> DataFrame:
    """Cost lines of the selected projects' items in range, before enrichment; ``nested`` leaves them in their items."""
    return _lines(tables, selected_projects(tables, filters).select("project_id"), rng, nested)


def report_child_lines(tables: Tables, filters: ProjectFilters, rng: ReportRange, nested: bool = False) -> DataFrame:
    """Cost lines of child projects' items in range, before enrichment; ``nested`` leaves them in their items."""
    return _lines(tables, child_projects(tables, filters, rng), rng, nested)


def enrich_lines(lines: DataFrame, tables: Tables, ctx: RunContext) -> DataFrame:
    """The 28 report columns of raw report lines, rows equal in all columns once."""
    return _report_rows(lines.withColumn("cost_lines", F.array(F.struct(*COST_LINE_COLUMNS))), tables, ctx)


def _item_keys() -> dict[str, Column]:
    """Keys of the names that depend on the item alone."""
    person = F.col("system_linkage_function").isin("ST", "OT", "PJ")
    return {
        "task_number": code_key("TASK", "task_id"),
        "job_name": code_key("JOB", "job_id"),
        "supplier_name": F.when(person, code_key("PERSON", "incurred_by_person_id")).otherwise(code_key("SUPPLIER", "vendor_id")),
        "po_line_number": code_key("PO_LINE", "po_line_id"),
        "wip_resource": code_key("WIP_RESOURCE", "wip_resource_id"),
        "item_number": code_key("INVENTORY_ITEM", "inventory_item_id", "org_id"),
        "cost_error": code_key("COST_ERROR", "cost_dist_rejection_code"),
    }


def _line_keys(line: Callable[[str], Column], ctx: RunContext) -> dict[str, Column]:
    """Keys of the names that depend on the cost line; ``line`` gives its columns."""
    order_id = F.when(F.col("transaction_source").isin(*ctx.po_sources), line("system_reference2").try_cast("long"))
    return {
        "po_number": code_key("PO_HEADER", order_id),
        "debit_code_combination": code_key("ACCOUNT", line("dr_code_combination_id")),
        "credit_code_combination": code_key("ACCOUNT", line("cr_code_combination_id")),
    }


def _report_rows(items: DataFrame, tables: Tables, ctx: RunContext) -> DataFrame:
    """The 28 report columns of items with their cost lines, rows equal in all columns once.

    Items are spread by their id once and stay there. Their keys alone travel
    to the names and codes, all in one join, and what they found comes back by
    item, so no lookup shuffles whole items and no task gets all items without
    some key. The last distinct finds equal rows in place, too. The items feed
    two branches; ``_item`` is never null and no branch drops items early, so
    that Spark sees the same shuffle in each and runs it once. Every item must
    have lines, of ``COST_LINE_COLUMNS`` alone.
    """
    by_id = (*_more_partitions(tables.expenditure_items), "_item")
    item_columns = [c for c in ITEM_COLUMNS if c not in ("expenditure_id", "cost_lines")]
    spread = items.select(
        F.coalesce("expenditure_item_id", F.lit(0)).alias("_item"), *item_columns, "cost_lines").repartition(*by_id).distinct()
    of_lines = F.flatten(F.transform("cost_lines", lambda line: F.array(*_line_keys(line.getField, ctx).values())))
    keys = F.array_distinct(F.array_compact(F.concat(F.array(code_key("PROJECT", "project_id"), *_item_keys().values()), of_lines)))
    asked = spread.select("_item", F.explode_outer(keys).alias("key"))
    projects = tables.projects.select(code_key("PROJECT", "project_id").alias("key"), F.struct(
        "project_id", "project_number", "gl_project_segment", "parent_project_number",
        E.project_class_code(ctx.product_line_category).alias("product_line")).alias("project"))
    names = report_names(tables, ctx).select("key", F.struct("key", "name").alias("named")).unionByName(projects, allowMissingColumns=True)
    by_item = asked.join(names, "key").repartition(*by_id).groupBy("_item").agg(
        F.map_from_entries(F.collect_set("named")).alias("_names"), F.collect_set("project").alias("_projects"))
    name = lambda keys: [F.try_element_at("_names", key).alias(out) for out, key in keys.items()]
    own_project = F.filter("_projects", lambda p: p["project_id"] == F.col("project_id"))
    named = spread.join(by_item, "_item", "left").select(
        "_item", *[c for c in item_columns if c not in ("project_id", "cost_dist_rejection_code")], *name(_item_keys()),
        "_names", "cost_lines", F.inline_outer(own_project))
    # A plain inline would have Spark drop items without lines early, in this branch alone.
    df = named.select(*[c for c in named.columns if c != "cost_lines"], F.inline_outer("cost_lines")).select("*", *name(_line_keys(F.col, ctx)))
    return df.select(
        "_item", "expenditure_item_id", "project_number", "gl_project_segment", "parent_project_number", "product_line",
        "task_number", "expenditure_item_date", "expenditure_type", "transaction_source", "quantity", "job_name",
        "raw_cost_rate", "supplier_name", F.col("attribute6").alias("misc_credit_account"),
        F.col("denom_currency_code").alias("currency"), F.col("burdened_cost").alias("cost_amount"),
        F.col("acct_currency_code").alias("accounted_currency"), F.col("acct_burdened_cost").alias("accounted_cost"),
        "po_number", "po_line_number", "wip_resource", "item_number",
        F.col("cost_error").alias("cost_dist_rejection_code"),
        "cost_distributed_flag", "gl_period_name", "debit_code_combination", "credit_code_combination",
        "orig_transaction_reference",
    ).distinct().drop("_item")


def _more_partitions(items: DataFrame) -> tuple[int, ...]:
    """The number of partitions for very many items; nothing where the session's own number, which Spark may lower, will do."""
    needed = -(-items.count() // ITEMS_PER_TASK)
    return (needed,) if needed > int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")) else ()


def code_key(kind: str, *ids: str | Column) -> Column:
    """Text key of a name or code among all kinds of them; NULL if any of its ids is."""
    return F.concat(F.lit(KEY_LETTERS[kind]), *[x for i in ids for x in (F.lit(" "), (F.col(i) if isinstance(i, str) else i).cast("string"))])


def report_names(tables: Tables, ctx: RunContext) -> DataFrame:
    """Key and name of everything that the report looks up by id, where exactly one row has the key."""
    ref = lambda kind, name, *ids: ref_kind(tables.ref_codes, kind).select(code_key(kind, *ids).alias("key"), F.col(name).cast("string").alias("name"))
    kinds = [
        project_tasks(tables.projects).select(code_key("TASK", "task_id").alias("key"), F.col("task_number").alias("name")),
        tables.people.select(code_key("PERSON", "person_id").alias("key"), F.col("full_name").alias("name")),
        E.account_strings(tables.gl_accounts).select(code_key("ACCOUNT", "code_combination_id").alias("key"), F.col("_account").alias("name")),
        E.cost_errors(tables.lookups, ctx).select(code_key("COST_ERROR", "lookup_code").alias("key"), F.col("description").alias("name")),
        ref("JOB", "name", "code_id"), ref("SUPPLIER", "name", "code_id"), ref("PO_HEADER", "code", "code_id"),
        ref("PO_LINE", "code", "code_id"), ref("WIP_RESOURCE", "code", "code_id"), ref("INVENTORY_ITEM", "code", "code_id", "org_id"),
    ]
    return exactly_one(reduce(DataFrame.unionByName, kinds).where("key is not null"), ["key"], ["name"])


def expenditure_report(tables: Tables, ctx: RunContext, filters: ProjectFilters, rng: ReportRange) -> DataFrame:
    """The 28-column report, rows equal in all columns once, which also removes re-delivered items."""
    scope = selected_projects(tables, filters).select("project_id").union(child_projects(tables, filters, rng)).distinct()
    return _report_rows(_with_report_lines(_items_of(tables, scope, rng)), tables, ctx)


def report_totals(report: DataFrame) -> DataFrame:
    """Per project and line currency: the report's distinct rows and their summed cost amount.

    The footer a reader checks the XML against. A grouped aggregate with
    partial aggregation, so a project with most of the lines is reduced in
    every task before the shuffle.
    """
    return report.groupBy("project_number", "currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("cost_amount").cast("decimal(18,2)").alias("cost_amount"),
    )


def report_union(direct: DataFrame, child: DataFrame, tables: Tables, ctx: RunContext) -> DataFrame:
    """Distinct union of enriched direct and child lines over the 28 output columns.

    Both may be nested in their items, which are then shuffled once instead of every line with a copy of its item.
    """
    lines = direct.unionByName(child)
    return _report_rows(lines, tables, ctx) if "cost_lines" in lines.columns else enrich_lines(lines, tables, ctx)


def _xml_text(c):
    """Element text: '&', '<' and '>' escaped; NULL as empty. Control characters that XML does not allow are left out."""
    s = F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "")
    return F.replace(F.replace(F.replace(s, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def report_xml_records(report: DataFrame, row_tag: str = "WARRANTY_REPORT_RECORD") -> DataFrame:
    """One XML record element per report row, 28 child tags; the item date prints as 06-MAR-2025."""
    parts = [F.lit(f"<{row_tag}>")]
    for c, tag in zip(REPORT_COLUMNS, XML_TAGS):
        value = report_date_label(c) if c == "expenditure_item_date" else F.col(c)
        parts += [F.lit(f"<{tag}>"), _xml_text(value), F.lit(f"</{tag}>")]
    parts.append(F.lit(f"</{row_tag}>"))
    return report.select("expenditure_item_id", F.concat(*parts).alias("record"))


def xml_head(root_tag: str = "WARRANTY_REPORT") -> str:
    return f'<?xml version="1.0" encoding="UTF-8" ?><{root_tag}>'


def xml_tail(root_tag: str = "WARRANTY_REPORT") -> str:
    return f"</{root_tag}>"


def report_xml_document(report: DataFrame, root_tag: str = "WARRANTY_REPORT",
                        row_tag: str = "WARRANTY_REPORT_RECORD") -> DataFrame:
    """The report as the lines of one XML document: declaration and root open, records, root close.

    ``part`` orders the lines (0 header, 1 records, 2 footer). The root is
    present even without records. Records need no order among themselves, as
    the report is a set of rows.
    """
    spark = report.sparkSession
    records = report_xml_records(report, row_tag).select(
        F.lit(1).alias("part"), "expenditure_item_id", F.col("record").alias("line")
    )
    frame = spark.createDataFrame(
        [(0, None, xml_head(root_tag)), (2, None, xml_tail(root_tag))], "part int, expenditure_item_id long, line string"
    )
    return frame.unionByName(records)
