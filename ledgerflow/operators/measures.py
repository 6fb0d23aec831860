"""Per-project measures of the reserve formula and the cost job.

Each measure is computed once for all projects with a grouped aggregate
(partial aggregation before the shuffle), then joined to the projects that
need it. Facts are reduced to project grain before any join, so a project
with many rows never multiplies another table's rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import MONEY, WIDE_MONEY, amount_malformed, exact_amount, zero_money
from ledgerflow.functions.lookups import active_raw
from ledgerflow.operators.projects import subproject_links, warranty_task
from ledgerflow.sources.tables import ref_kind, unique_drafts, unique_items


POSTING_KEY = ["org_id", "project_id", "task_id", "expenditure_type", "transaction_source"]


def money_sum(c: str | Column) -> Column:
    """Sum of money, NULLs as 0, as decimal(18,2)."""
    column = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.coalesce(column, zero_money())), zero_money()).cast(MONEY)


def latest_baseline(versions: DataFrame) -> DataFrame:
    """Baselined versions with the highest non-NULL number per (project, budget type).

    Tied versions all survive. Written as a grouped max and a semi join rather
    than a window, so a project with very many versions is pre-aggregated
    instead of sorted in one task.
    """
    baselined = versions.where((F.col("budget_status_code") == F.lit("B")) & F.col("version_number").isNotNull())
    top = baselined.groupBy("project_id", "budget_type_code").agg(F.max("version_number").alias("version_number"))
    return baselined.join(top, ["project_id", "budget_type_code", "version_number"], "left_semi")


def cost_budget_sums(versions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Cost budget per project that has budget lines on its task in ``tasks`` (project_id, task_id)."""
    return budget_sums(versions, tasks).select("project_id", "cost_budget").where(F.col("cost_budget").isNotNull())


def budget_sums(versions: DataFrame, tasks: DataFrame, revenue_type: str = "AR") -> DataFrame:
    """Both budgets per project in one pass over its latest baselined versions.

    Only projects with a task in ``tasks`` (project_id, task_id) are
    measured, so the versions of other projects are dropped before the
    aggregation. cost_budget sums the lines of AC versions on that task,
    inside each version's row; revenue_budget sums the header revenue of
    ``revenue_type`` versions. NULL where the project has no such version.
    """
    latest = latest_baseline(versions).where(F.col("budget_type_code").isin("AC", revenue_type))
    keyed = latest.join(tasks.where(F.col("task_id").isNotNull()), "project_id")
    on_task = F.aggregate(
        F.filter("lines", lambda line: line["task_id"] == F.col("task_id")),
        F.lit(Decimal("0.00")).cast(WIDE_MONEY),
        lambda acc, line: (acc + F.coalesce(line["raw_cost"], zero_money())).cast(WIDE_MONEY),
    )
    is_cost = F.col("budget_type_code") == F.lit("AC")
    is_revenue = F.col("budget_type_code") == F.lit(revenue_type)
    return keyed.groupBy("project_id").agg(
        F.sum(F.when(is_cost, on_task)).cast(MONEY).alias("cost_budget"),
        F.sum(F.when(is_revenue, F.coalesce(F.col("revenue"), zero_money()))).cast(MONEY).alias("revenue_budget"),
    )


def cost_budget(versions: DataFrame, projects: DataFrame, task_number: str) -> DataFrame:
    """Cost budget on the warranty task, from the latest baselined AC versions.

    One row per project that has a single warranty task; 0 when it has no such
    budget lines.
    """
    tasks = warranty_task(projects, task_number).where(F.col("task_id").isNotNull())
    sums = cost_budget_sums(versions, tasks)
    return tasks.select("project_id").join(sums, "project_id", "left").select(
        "project_id", F.coalesce("cost_budget", zero_money()).alias("cost_budget")
    )


def revenue_budget_sums(versions: DataFrame, budget_type: str = "AR") -> DataFrame:
    """Header revenue of the latest baselined versions of ``budget_type``, per project that has them."""
    latest = latest_baseline(versions).where(F.col("budget_type_code") == F.lit(budget_type))
    return latest.groupBy("project_id").agg(money_sum("revenue").alias("revenue_budget"))


def revenue_budget(versions: DataFrame, budget_type: str = "AR") -> DataFrame:
    """Header revenue of the latest baselined versions of ``budget_type``, per project.

    One row per project with any budget version; 0 when none is baselined.
    """
    sums = revenue_budget_sums(versions, budget_type)
    return versions.select("project_id").distinct().join(sums, "project_id", "left").select(
        "project_id", F.coalesce("revenue_budget", zero_money()).alias("revenue_budget")
    )


def revenue_status_col() -> Column:
    """Status of a draft revenue, first rule that matches."""
    code = F.col("transfer_status_code")
    return (
        F.when(F.col("generation_error_flag") == F.lit("Y"), F.lit("GENERATION ERROR"))
        .when(F.col("released_date").isNull(), F.lit("UNRELEASED"))
        .when(code == F.lit("P"), F.lit("RELEASED"))
        .when(code == F.lit("X"), F.lit("REJECTED IN TRANSFER"))
        .when(code == F.lit("T"), F.lit("TRANSFERRED"))
        .when(code == F.lit("A"), F.lit("ACCEPTED"))
        .when(code == F.lit("R"), F.lit("REJECTED"))
        .otherwise(F.lit("RECEIVED"))
    )


def revenue_status(drafts: DataFrame) -> DataFrame:
    """One row per distinct draft revenue with its status."""
    return unique_drafts(drafts).select("project_id", "draft_revenue_num", revenue_status_col().alias("status"))


def project_revenue_sums(drafts: DataFrame, lookups: DataFrame, *by: Column) -> DataFrame:
    """Revenue to date per project that has a draft in a status meaning Released or Accepted.

    The status code list has no enabled or date test. A draft delivered twice
    counts once; each draft's items are summed inside its row first, so the
    de-duplication shuffle carries one amount per draft. Named columns ``by``
    split the sums further.
    """
    counted_status = lookups.where(
        (F.col("lookup_type") == F.lit("INVOICE/REVENUE STATUS")) & F.col("meaning").isin("Released", "Accepted")
    ).select(F.col("lookup_code").alias("status"))
    draft_amount = F.aggregate(
        "items", F.lit(Decimal("0.00")).cast(WIDE_MONEY),
        lambda acc, item: (acc + F.coalesce(item["amount"], zero_money())).cast(WIDE_MONEY),
    )
    per_draft = unique_drafts(drafts.select(
        "project_id", "draft_revenue_num", revenue_status_col().alias("status"), draft_amount.alias("_amount"), *by
    ))
    counted = per_draft.join(counted_status, "status", "left_semi")
    further = [c for c in per_draft.columns if c not in ("project_id", "draft_revenue_num", "status", "_amount")]
    return counted.groupBy("project_id", *further).agg(F.sum("_amount").cast(MONEY).alias("revenue"))


def project_revenue(drafts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Revenue to date from drafts whose status means Released or Accepted.

    One row per project with any draft; 0 when none counts.
    """
    sums = project_revenue_sums(drafts, lookups)
    return drafts.select("project_id").distinct().join(sums, "project_id", "left").select(
        "project_id", F.coalesce("revenue", zero_money()).alias("revenue")
    )


def excluded_invoice_types(ref_codes: DataFrame, lookups: DataFrame, ctx: RunContext) -> DataFrame:
    """(type id, org) pairs whose type name is an active excluded code, ignoring case."""
    codes = lookups.where(
        (F.col("lookup_type") == F.lit("BILL_AR_REV_SOURCE")) & (F.col("language") == F.lit(ctx.language))
        & (F.col("enabled_flag") == F.lit("Y")) & (F.col("description") == F.lit("TYPE"))
        & (F.col("tag") == F.lit("EXCLUDE")) & active_raw(ctx)
    ).select(F.upper("lookup_code").alias("_name"))
    types = ref_kind(ref_codes, "INVOICE_TYPE").select(
        F.col("code_id").alias("cust_trx_type_id"), "org_id", F.upper("name").alias("_name")
    )
    return types.join(codes, "_name", "left_semi").select("cust_trx_type_id", "org_id").distinct()


def countable_invoices(invoices: DataFrame, ref_codes: DataFrame, lookups: DataFrame, ctx: RunContext,
                       with_distributions: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Complete invoices not from the excluded source and not of an excluded type.

    One row per invoice and matching source row: a source id named twice
    gives two rows, as the source join has no org condition.
    """
    sources = ref_kind(ref_codes, "INVOICE_SOURCE").select(
        F.col("code_id").alias("batch_source_id"), F.col("name").alias("source_name")
    )
    cols = ["customer_trx_id", "org_id", "project_number", "cust_trx_type_id", "batch_source_id", *extra]
    if with_distributions:
        cols.append("distributions")
    complete = invoices.where(F.col("complete_flag") == F.lit("Y")).select(*cols)
    return (
        complete.join(sources, "batch_source_id")
        .where(F.col("source_name") != F.lit(ctx.excluded_invoice_source))
        .join(excluded_invoice_types(ref_codes, lookups, ctx), ["cust_trx_type_id", "org_id"], "left_anti")
    )


def invoice_revenue(invoices: DataFrame, ref_codes: DataFrame, lookups: DataFrame, ctx: RunContext, *by: str) -> DataFrame:
    """REV distribution amounts of countable invoices per (org, project number), and per invoice columns ``by``."""
    countable = countable_invoices(invoices, ref_codes, lookups, ctx, with_distributions=True, extra=by).where(
        F.col("project_number").isNotNull()
    )
    rev = F.aggregate(
        F.filter("distributions", lambda d: d["account_class"] == F.lit("REV")),
        F.lit(Decimal("0.00")).cast(WIDE_MONEY),
        lambda acc, d: (acc + F.coalesce(d["amount"], zero_money())).cast(WIDE_MONEY),
    )
    return countable.groupBy("org_id", "project_number", *by).agg(F.sum(rev).cast(MONEY).alias("revenue"))


def own_revenue(projects: DataFrame, project_rev: DataFrame, invoice_rev: DataFrame) -> DataFrame:
    """Per project with any revenue: its project revenue and the invoice revenue of its own (org, number)."""
    pa = project_rev.select("project_id", F.col("revenue").alias("_pa"))
    ar = invoice_rev.select("org_id", "project_number", F.col("revenue").alias("_ar"))
    return (
        projects.select("project_id", "org_id", "project_number")
        .join(pa, "project_id", "left")
        .join(ar, ["org_id", "project_number"], "left")
        .where(F.col("_pa").isNotNull() | F.col("_ar").isNotNull())
        .select("project_id", "_pa", "_ar")
    )


def child_revenue_sums(projects: DataFrame, own: DataFrame) -> DataFrame:
    """Child revenue per parent project that has linked children (project_id, child_revenue).

    ``own`` is ``own_revenue``: each child counts under its own org.
    """
    links = subproject_links(projects).select("parent_project_id", "child_project_id")
    per_link = links.join(own.withColumnRenamed("project_id", "child_project_id"), "child_project_id", "left")
    return per_link.groupBy(F.col("parent_project_id").alias("project_id")).agg(
        (money_sum("_pa") + money_sum("_ar")).cast(MONEY).alias("child_revenue")
    )


def subproject_revenue_sums(projects: DataFrame, project_rev: DataFrame, invoice_rev: DataFrame) -> DataFrame:
    """Child revenue per parent project that has linked children (project_id, child_revenue).

    Each child counts under its own org: its project revenue plus the invoice
    revenue of its own (org, number).
    """
    return child_revenue_sums(projects, own_revenue(projects, project_rev, invoice_rev))


def subproject_revenue(projects: DataFrame, project_rev: DataFrame, invoice_rev: DataFrame) -> DataFrame:
    """Child revenue per project: project and invoice revenue of each linked child.

    Each child counts under its own org. One row per project; 0 without children.
    """
    sums = subproject_revenue_sums(projects, project_rev, invoice_rev)
    return projects.select("project_id").join(sums, "project_id", "left").select(
        "project_id", F.coalesce("child_revenue", zero_money()).alias("child_revenue")
    )


def manual_reserve_items(items: DataFrame, projects: DataFrame, expenditure_type: str | None = None,
                         source: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Items not stamped by the posting job: attribute1 (NULL read as 'X') differs from the project number.

    ``expenditure_type`` and ``source`` keep only items of that posting type and
    source; the test reaches the Parquet scan as a pushed filter. ``extra``
    names further item columns to return.
    """
    numbers = projects.select("project_id", F.col("project_number").alias("_number"))
    scoped = items.where(_key_filter(expenditure_type, source))
    return (
        unique_items(scoped.select(
            "expenditure_item_id", "project_id", "org_id", "task_id", "expenditure_type",
            "transaction_source", "raw_cost", "attribute1", *extra,
        ))
        .join(numbers, "project_id")
        .where(F.coalesce(F.col("attribute1"), F.lit("X")) != F.col("_number"))
        .select("expenditure_item_id", "project_id", "org_id", "task_id", "expenditure_type",
                "transaction_source", "raw_cost", *extra)
    )


def _key_filter(expenditure_type: str | None, source: str | None) -> Column:
    cond = F.lit(True)
    if expenditure_type is not None:
        cond = cond & (F.col("expenditure_type") == F.lit(expenditure_type))
    if source is not None:
        cond = cond & (F.col("transaction_source") == F.lit(source))
    return cond


def accumulated_reserve(interface_rows: DataFrame, items: DataFrame, projects: DataFrame,
                        expenditure_type: str | None = None, source: str | None = None) -> DataFrame:
    """Reserve already booked per posting key: created postings plus manual items.

    Each part is rounded to cents before adding. A created row whose amount text
    is not a number marks the key ``bad_history`` and leaves ``booked`` NULL, so
    the reserve is not accrued a second time on a misread history.
    ``expenditure_type`` and ``source`` restrict the keys before either side is
    read, so a run that needs one posting type never aggregates the others.
    """
    created = interface_rows.where(
        (F.col("status") == F.lit("CREATED")) & _key_filter(expenditure_type, source)
    ).groupBy(*POSTING_KEY).agg(
        F.coalesce(F.round(F.sum(exact_amount("attribute10")), 2), F.lit(0)).cast(MONEY).alias("_posted"),
        F.max(amount_malformed("attribute10")).alias("_bad"),
    )
    # Summed by the stamped project number before projects are joined, so that a project with very many items is small by then.
    stamped = unique_items(items.where(_key_filter(expenditure_type, source)).select(
        "expenditure_item_id", *POSTING_KEY, "raw_cost", F.coalesce("attribute1", F.lit("X")).alias("_stamp")
    )).groupBy(*POSTING_KEY, "_stamp").agg(F.sum("raw_cost").alias("_cost"))
    by_hand = stamped.join(projects.select("project_id", "project_number"), "project_id").where(F.col("_stamp") != F.col("project_number"))
    manual = by_hand.groupBy(*POSTING_KEY).agg(F.round(money_sum("_cost"), 2).cast(MONEY).alias("_manual"))
    both = created.join(manual, POSTING_KEY, "full")
    bad = F.coalesce(F.col("_bad"), F.lit(False))
    booked = (F.coalesce("_posted", zero_money()) + F.coalesce("_manual", zero_money())).cast(MONEY)
    return both.select(
        *POSTING_KEY,
        F.when(bad, F.lit(None).cast(MONEY)).otherwise(booked).alias("booked"),
        bad.alias("bad_history"),
    )


def booked_reserve_by_period(interface_rows: DataFrame, source: str = "Warranty Provision") -> DataFrame:
    """Booked reserve per project and period label from created postings of ``source``."""
    created = interface_rows.where((F.col("status") == F.lit("CREATED")) & (F.col("transaction_source") == F.lit(source)))
    return created.groupBy("project_id", F.col("attribute8").alias("period")).agg(
        F.coalesce(F.round(F.sum(exact_amount("attribute10")), 2), F.lit(0)).cast(MONEY).alias("booked"),
        F.count_if(amount_malformed("attribute10")).alias("bad_rows"),
    )


def cost_reclass_history(interface_rows: DataFrame, source: str = "Warranty Cost",
                         first_type: str = "Warranty Charge", second_type: str = "Warranty Offset") -> DataFrame:
    """Warranty cost already moved by created cost postings, per project and period label.

    ``charged`` sums the first-type legs, ``offset`` the second-type legs and
    ``net`` both (0 when every pair balanced); rows of other types are left
    out. A grouped aggregate with partial aggregation before the shuffle.
    """
    created = interface_rows.where(
        (F.col("status") == F.lit("CREATED")) & (F.col("transaction_source") == F.lit(source))
        & F.col("expenditure_type").isin(first_type, second_type)
    )
    first = F.col("expenditure_type") == F.lit(first_type)
    return created.groupBy("project_id", F.col("attribute8").alias("period")).agg(
        money_sum(F.when(first, F.col("raw_cost"))).alias("charged"),
        money_sum(F.when(~first, F.col("raw_cost"))).alias("offset"),
        money_sum("raw_cost").alias("net"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def project_cost_total(items: DataFrame, source: str, first_type: str) -> DataFrame:
    """Project cost not yet reclassified by the cost job.

    Lines of other (non-NULL) sources with transfer status V or A, plus lines of
    ``source`` itself not of ``first_type``; the second part holds earlier
    offsetting legs, so the sum is what is still to move. Not rounded. One row
    per project with items, 0 when nothing counts.

    Each item's lines are summed inside the row (no explode) before re-delivered
    rows are collapsed, so that shuffle carries one number per item instead of
    its cost lines; items are then summed per project with partial aggregation,
    so the hot project is reduced map-side before the shuffle.
    """
    per_item = unique_items(items.select(
        "expenditure_item_id", "project_id", item_cost_amount(source, first_type).alias("_item_total")
    ))
    return per_item.groupBy("project_id").agg(F.sum("_item_total").cast(MONEY).alias("total"))


def item_cost_amount(source: str, first_type: str) -> Column:
    """The part of one item's cost lines that counts toward ``project_cost_total``."""
    src = F.col("transaction_source")
    other = src.isNotNull() & (src != F.lit(source))
    own = (src == F.lit(source)) & (F.col("expenditure_type") != F.lit(first_type))
    line_sum = F.aggregate(
        "cost_lines",
        F.lit(Decimal("0.00")).cast(WIDE_MONEY),
        lambda acc, line: (acc + F.when(
            own | (other & line["transfer_status_code"].isin("V", "A")), F.coalesce(line["amount"], zero_money())
        ).otherwise(zero_money())).cast(WIDE_MONEY),
    )
    return F.coalesce(line_sum, F.lit(Decimal("0.00")).cast(WIDE_MONEY))
