"""Name and code lookups that enrich projects, items, cost lines and postings.

Each adds one column with exactly-one semantics (no match or several give
NULL) and never changes the row count. Dimensions are reduced to one row per
key before the join, so Spark can broadcast them when they are small and
sort-merge them when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import text_or_empty
from ledgerflow.functions.lookups import active_day, exactly_one, lookup
from ledgerflow.operators.projects import only_match
from ledgerflow.sources.tables import project_tasks, ref_kind, unique_items


def with_project_org(df: DataFrame, ref_codes: DataFrame, org_col: str = "carrying_out_organization_id",
                     out: str = "organization_name") -> DataFrame:
    """Name of the carrying-out organisation."""
    orgs = ref_kind(ref_codes, "ORGANIZATION")
    return lookup(df, orgs, {org_col: "code_id"}, {"name": out})


def rejection_reasons(lookups: DataFrame, ctx: RunContext) -> DataFrame:
    """Code -> 'meaning: description' for active transaction rejection codes (by day)."""
    codes = lookups.where(
        (F.col("lookup_type") == F.lit("TRANSACTION REJECTION REASON")) & (F.col("enabled_flag") == F.lit("Y"))
        & active_day(ctx)
    ).select(
        F.col("lookup_code").alias("transaction_rejection_code"),
        F.concat(text_or_empty("meaning"), F.lit(": "), text_or_empty("description")).alias("reason"),
    )
    return exactly_one(codes, ["transaction_rejection_code"], ["reason"])


def with_rejection_reason(df: DataFrame, lookups: DataFrame, ctx: RunContext,
                          code_col: str = "transaction_rejection_code", out: str = "reason") -> DataFrame:
    """Readable text of a transaction rejection code."""
    codes = lookups.where(
        (F.col("lookup_type") == F.lit("TRANSACTION REJECTION REASON")) & (F.col("enabled_flag") == F.lit("Y"))
        & active_day(ctx)
    ).withColumn("_text", F.concat(text_or_empty("meaning"), F.lit(": "), text_or_empty("description")))
    return lookup(df, codes, {code_col: "lookup_code"}, {"_text": out})


def with_po_number(lines: DataFrame, ref_codes: DataFrame, ctx: RunContext, out: str = "po_number") -> DataFrame:
    """Order number of a receipt or inventory cost line, from its system_reference2."""
    headers = ref_kind(ref_codes, "PO_HEADER")
    keyed = lines.withColumn(
        "_po_header_id",
        F.when(F.col("transaction_source").isin(*ctx.po_sources), F.col("system_reference2").try_cast("long")),
    )
    return lookup(keyed, headers, {"_po_header_id": "code_id"}, {"code": out}).drop("_po_header_id")


def project_class_code(category: str) -> Column:
    """Class code of the project's only class in ``category``, from its own class list; else NULL."""
    return only_match("classes", lambda c: c["class_category"] == F.lit(category), "class_code")


def with_project_class(df: DataFrame, projects: DataFrame, category: str, out: str = "product_line") -> DataFrame:
    """Class code of the project's only class in ``category``.

    Classes are nested in the project's row and project ids are unique, so the
    class is chosen inside the row and joined once per project.
    """
    classes = projects.select(F.col("project_id").alias("_class_project_id"), project_class_code(category).alias(out))
    return df.join(classes, df["project_id"] == classes["_class_project_id"], "left").drop("_class_project_id")


def with_job_name(items: DataFrame, ref_codes: DataFrame, out: str = "job_name") -> DataFrame:
    return lookup(items, ref_kind(ref_codes, "JOB"), {"job_id": "code_id"}, {"name": out})


def cost_errors(lookups: DataFrame, ctx: RunContext) -> DataFrame:
    """The cost distribution rejection codes in use (language, enabled, active by day)."""
    return lookups.where(
        (F.col("lookup_type") == F.lit("COST DIST REJECTION CODE")) & (F.col("language") == F.lit(ctx.language))
        & (F.col("enabled_flag") == F.lit("Y")) & active_day(ctx)
    )


def with_cost_error(items: DataFrame, lookups: DataFrame, ctx: RunContext, out: str = "cost_error") -> DataFrame:
    """Description of the item's cost distribution rejection code."""
    return lookup(items, cost_errors(lookups, ctx), {"cost_dist_rejection_code": "lookup_code"}, {"description": out})


def with_task_number(items: DataFrame, projects: DataFrame, out: str = "task_number") -> DataFrame:
    """Task number of the item's task, looked up over all projects' tasks."""
    tasks = project_tasks(projects)
    return lookup(items, tasks, {"task_id": "task_id"}, {"task_number": out})


def with_item_number(items: DataFrame, ref_codes: DataFrame, out: str = "item_number") -> DataFrame:
    """Inventory item number by item and the expenditure item's operating unit."""
    return lookup(items, ref_kind(ref_codes, "INVENTORY_ITEM"),
                  {"inventory_item_id": "code_id", "org_id": "org_id"}, {"code": out})


def with_wip_resource(items: DataFrame, ref_codes: DataFrame, out: str = "wip_resource") -> DataFrame:
    return lookup(items, ref_kind(ref_codes, "WIP_RESOURCE"), {"wip_resource_id": "code_id"}, {"code": out})


def with_po_line_number(items: DataFrame, ref_codes: DataFrame, out: str = "po_line_number") -> DataFrame:
    lines = ref_kind(ref_codes, "PO_LINE").withColumn("code", F.col("code").cast("string"))
    return lookup(items, lines, {"po_line_id": "code_id"}, {"code": out})


def with_person_name(items: DataFrame, people: DataFrame, out: str = "person_name") -> DataFrame:
    """Full name of the person who incurred the item; no date test, so two rows give NULL."""
    return lookup(items, people, {"incurred_by_person_id": "person_id"}, {"full_name": out})


def person_name_on_date(items: DataFrame, people: DataFrame) -> DataFrame:
    """Each item with the name that the person who incurred it had on the item's day; NULL before their first row.

    A person's dated rows are few and travel as one list, so items meet them in
    a plain join on the person and never as a range join or a group.
    """
    history = people.groupBy("person_id").agg(F.array_sort(F.collect_set(F.struct(
        F.to_date("effective_start_date").alias("since"), "effective_start_date", "full_name"))).alias("_names"))
    dated = unique_items(items.select("expenditure_item_id", F.col("incurred_by_person_id").alias("person_id"), "expenditure_item_date"))
    begun = F.filter("_names", lambda n: n["since"] <= F.to_date("expenditure_item_date"))
    return dated.join(history, "person_id", "left").select(
        "expenditure_item_id", F.try_element_at(begun, F.lit(-1))["full_name"].alias("person_name"))


def account_strings(accounts: DataFrame) -> DataFrame:
    """Account id -> segments 1-11 joined by '-', NULL segments as empty (always ten hyphens)."""
    segments = [text_or_empty(f"segment{i}") for i in range(1, 12)]
    return accounts.select("code_combination_id", F.concat_ws("-", *segments).alias("_account"))


def with_account_string(df: DataFrame, accounts: DataFrame, id_col: str, out: str) -> DataFrame:
    return lookup(df, account_strings(accounts), {id_col: "code_combination_id"}, {"_account": out})


def with_supplier_name(items: DataFrame, ref_codes: DataFrame, out: str = "vendor_name") -> DataFrame:
    return lookup(items, ref_kind(ref_codes, "SUPPLIER"), {"vendor_id": "code_id"}, {"name": out})


def with_party_name(items: DataFrame, people: DataFrame, ref_codes: DataFrame, out: str = "party_name") -> DataFrame:
    """The person for linkage ST, OT or PJ (NULL stays NULL), otherwise the supplier."""
    named = with_supplier_name(with_person_name(items, people, "_person"), ref_codes, "_vendor")
    return named.withColumn(
        out,
        F.when(F.col("system_linkage_function").isin("ST", "OT", "PJ"), F.col("_person")).otherwise(F.col("_vendor")),
    ).drop("_person", "_vendor")
