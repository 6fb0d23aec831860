"""Warranty reserve accrual: the reserve each eligible project should book, and its postings.

reserve = round(cost budget / revenue budget x revenue to date - reserve already booked, 2)

All measures are aggregated once for every project and joined at project
grain, so each join has one row per key on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import (
    MONEY, exact_amount, is_plain_number, number_text, period_label, provision_comment, reserve_amount, text_or_empty, week_ending, zero_money,
)
from ledgerflow.operators import measures as M
from ledgerflow.operators.enrichment import project_class_code, with_project_org
from ledgerflow.operators.projects import eligible_projects, operating_units, warranty_task_id
from ledgerflow.operators.staging import ELIGIBLE, interface_layout, staging_upsert
from ledgerflow.session import new_run_folder
from ledgerflow.sinks import RunStore
from ledgerflow.sources.tables import Tables

FAILURES = ("NO_TASK", "NO_COST_BUDGET", "NO_REVENUE_BUDGET", "BAD_HISTORY")


@dataclass(frozen=True)
class ProjectFilters:
    """Optional filters; None means any value (a NULL column still never passes)."""

    project_number: str | None = None
    project_type: str | None = None
    unit: str | None = None


def provision_measures(tables: Tables, ctx: RunContext, filters: ProjectFilters = ProjectFilters()) -> DataFrame:
    """Every eligible project with its task, the five measures and the raw reserve inputs.

    Each measure joins as a sparse per-key sum (only keys with rows), and a
    missing sum reads as 0, so no measure needs a dense one-row-per-project
    table of its own.
    """
    projects = tables.projects
    eligible = eligible_projects(
        projects, tables.ref_codes, tables.lookups, ctx.provision_lookup_type, ctx,
        filters.project_number, filters.project_type, filters.unit,
    ).select(
        "project_id", "project_number", "project_type", "org_id", "carrying_out_organization_id",
        warranty_task_id(ctx.task_number).alias("task_id"),
    )
    budgets = M.budget_sums(tables.budget_versions, eligible.select("project_id", "task_id"))
    pa = M.project_revenue_sums(tables.draft_revenues, tables.lookups)
    ar = M.invoice_revenue(tables.invoices, tables.ref_codes, tables.lookups, ctx)
    own = M.own_revenue(projects, pa, ar)
    child = M.child_revenue_sums(projects, own)
    booked = M.accumulated_reserve(
        tables.interface_rows, tables.expenditure_items, projects, ctx.provision_type, ctx.provision_source,
    ).select("org_id", "project_id", "task_id", F.col("booked").alias("_booked"), "bad_history")

    z = zero_money()
    joined = (
        eligible.join(budgets, "project_id", "left")
        .join(own, "project_id", "left")
        .join(child, "project_id", "left")
        .join(booked, ["org_id", "project_id", "task_id"], "left")
    )
    return joined.select(
        "project_id", "project_number", "project_type", "org_id", "carrying_out_organization_id",
        "task_id",
        F.when(F.col("task_id").isNotNull(), F.lit(ctx.task_number)).alias("task_number"),
        F.coalesce("cost_budget", z).alias("_c"),
        F.coalesce("revenue_budget", z).alias("_b"),
        F.coalesce("_pa", z).alias("_pa"),
        F.coalesce("_ar", z).alias("_ar"),
        F.coalesce("child_revenue", z).alias("_child"),
        F.when(F.coalesce("bad_history", F.lit(False)), F.lit(None).cast(MONEY))
        .otherwise(F.coalesce("_booked", z)).alias("_a"),
        F.coalesce("bad_history", F.lit(False)).alias("_bad"),
    )


def outcome_col() -> Column:
    """Why a project posts or not, first rule that matches. Negative amounts pass."""
    return (
        F.when(F.col("task_id").isNull(), F.lit("NO_TASK"))
        .when(F.col("_c") == F.lit(0), F.lit("NO_COST_BUDGET"))
        .when(F.col("_b") == F.lit(0), F.lit("NO_REVENUE_BUDGET"))
        .when(F.col("_bad"), F.lit("BAD_HISTORY"))
        .when(F.col("_reserve") == F.lit(0), F.lit("ZERO_RESERVE"))
        .otherwise(F.lit("POST"))
    )


def project_reserve_today(tables: Tables, ctx: RunContext, filters: ProjectFilters = ProjectFilters()) -> DataFrame:
    """Read-only: outcome, measures and reserve of each eligible project for the run day.

    Measures the outcome stops before are NULL: nothing for NO_TASK, only the
    budgets for NO_COST_BUDGET and NO_REVENUE_BUDGET, no booked reserve or
    reserve for BAD_HISTORY.
    """
    m = provision_measures(tables, ctx, filters)
    revenue = (F.col("_pa") + F.col("_ar") + F.col("_child")).cast(MONEY)
    m = m.withColumn("_r", revenue).withColumn(
        "_reserve", F.when(F.col("task_id").isNotNull() & ~F.col("_bad"), reserve_amount("_c", "_b", "_r", "_a"))
    ).withColumn("outcome", outcome_col())
    o = F.col("outcome")
    reached_budgets = o != F.lit("NO_TASK")
    reached_revenue = o.isin("BAD_HISTORY", "ZERO_RESERVE", "POST")
    reached_reserve = o.isin("ZERO_RESERVE", "POST")
    return m.select(
        "project_id", "project_number", "project_type", "org_id", "carrying_out_organization_id",
        "task_id", "task_number", "outcome",
        F.when(reached_budgets, F.col("_c")).alias("cost_budget"),
        F.when(reached_budgets, F.col("_b")).alias("revenue_budget"),
        F.when(reached_revenue, F.col("_r")).alias("revenue_to_date"),
        F.when(reached_reserve, F.col("_a")).alias("booked_reserve"),
        F.when(reached_reserve, F.col("_reserve")).alias("reserve"),
        F.when(reached_revenue, F.col("_pa")).alias("project_revenue"),
        F.when(reached_revenue, F.col("_ar")).alias("invoice_revenue"),
    )


def reserve_by_product_line(today: DataFrame, projects: DataFrame, ref_codes: DataFrame, ctx: RunContext) -> DataFrame:
    """Today's reserve per operating unit and product line class, for review before a run posts it.

    One row per (unit, product line) holding eligible projects; projects
    without a single class of the category group under a NULL product line.
    reserve_to_post sums the reserve of POST projects (0.00 when none posts).
    """
    classes = projects.select("project_id", project_class_code(ctx.product_line_category).alias("product_line"))
    scoped = today.join(classes, "project_id", "left").join(operating_units(ref_codes), "org_id", "left")
    posts = F.col("outcome") == F.lit("POST")
    return scoped.groupBy("unit_short_name", "product_line").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.count_if(posts).alias("n_post"),
        F.coalesce(F.sum(F.when(posts, F.col("reserve"))), zero_money()).cast(MONEY).alias("reserve_to_post"),
    )


def reserve_change_explained(tables: Tables, ctx: RunContext) -> DataFrame:
    """How far each project's required reserve moved since its last created posting, and which input moved it.

    The inputs of that posting are the texts stored on it. They are replaced by
    today's one after the other, cost budget first, so the effects add up to
    the whole change. Texts that are no plain number leave the effects NULL.
    """
    posted = tables.interface_rows.where(
        (F.col("status") == F.lit("CREATED")) & (F.col("transaction_source") == F.lit(ctx.provision_source)))
    texts = {"c0": "attribute6", "b0": "attribute5", "r0": "attribute4"}
    last = posted.groupBy("project_id").agg(F.max(F.struct("expenditure_item_date", "orig_transaction_reference", *texts.values())).alias("last"))
    old = last.select("project_id", "last.orig_transaction_reference", *[
        F.when(is_plain_number(f"last.{column}"), exact_amount(f"last.{column}")).alias(name) for name, column in texts.items()])
    now = provision_measures(tables, ctx).where("task_id is not null").select(
        "project_id", F.col("_c").alias("c1"), F.col("_b").alias("b1"), (F.col("_pa") + F.col("_ar") + F.col("_child")).cast(MONEY).alias("r1"))
    required = lambda c, b, r: F.coalesce(reserve_amount(c, b, r, zero_money()), zero_money())
    before, step, other, after = required("c0", "b0", "r0"), required("c1", "b0", "r0"), required("c1", "b1", "r0"), required("c1", "b1", "r1")
    readable = F.col("c0").isNotNull() & F.col("b0").isNotNull() & F.col("r0").isNotNull()
    changes = {"required_before": before, "cost_budget_effect": step - before, "revenue_budget_effect": other - step, "revenue_effect": after - other}
    return now.join(old, "project_id").select(
        "project_id", "orig_transaction_reference", *[F.when(readable, v).cast(MONEY).alias(k) for k, v in changes.items()], after.alias("required_now"))


def halt_after_first(outcomes: DataFrame, failed: Column) -> DataFrame:
    """Projects after the first one matching ``failed``, in project id order, become HALTED.

    The first failed id is a scalar subquery, evaluated once, not a join.
    """
    first_failure = outcomes.where(failed).agg(F.min("project_id")).scalar()
    halted = first_failure.isNotNull() & (F.col("project_id") > first_failure)
    return outcomes.withColumn("outcome", F.when(halted, F.lit("HALTED")).otherwise(F.col("outcome")))


def ordered_project_cutoff(today: DataFrame) -> DataFrame:
    """Stop at the first failure in project id order: later projects are HALTED."""
    return halt_after_first(today, F.col("outcome").isin(*FAILURES))


def apply_skips(outcomes: DataFrame, ctx: RunContext, skip_projects: DataFrame | None,
                halt_on: Column | None) -> DataFrame:
    """Replace outcomes of skipped projects, then apply the stop-at-first-failure rule if asked."""
    if skip_projects is not None:
        outcomes = outcomes.join(skip_projects.withColumnRenamed("outcome", "_skip"), "project_id", "left").withColumn(
            "outcome", F.coalesce(F.col("_skip"), F.col("outcome"))
        ).drop("_skip")
    if halt_on is None and ctx.halt_on_first_error:
        halt_on = F.col("outcome").isin(*FAILURES)
    if halt_on is not None:
        outcomes = halt_after_first(outcomes, halt_on)
    return outcomes


def provision_formula_text(today: DataFrame) -> DataFrame:
    """Audit comment and revenue split text of each POST project."""
    posted = today.where(F.col("outcome") == F.lit("POST"))
    return posted.select(
        "project_id",
        provision_comment("cost_budget", "revenue_budget", "revenue_to_date", "booked_reserve", "reserve").alias("comment"),
        F.concat(text_or_empty(number_text("project_revenue")), F.lit(";"),
                 text_or_empty(number_text("invoice_revenue"))).alias("revenue_split"),
    )


def provision_rows(today: DataFrame, ref_codes: DataFrame, ctx: RunContext) -> DataFrame:
    """The interface-layout posting row of each POST project, without a reference yet."""
    posted = with_project_org(today.where(F.col("outcome") == F.lit("POST")), ref_codes)
    as_of = ctx.as_of_col()
    batch = ctx.batch_name(ctx.provision_source)
    rows = posted.select(
        F.lit(ctx.provision_source).alias("transaction_source"),
        F.lit(batch).alias("batch_name"),
        "org_id", "project_id", "task_id",
        F.lit(ctx.provision_type).alias("expenditure_type"),
        "project_number", "task_number", "organization_name",
        as_of.alias("expenditure_item_date"),
        week_ending(as_of).alias("expenditure_ending_date"),
        F.lit(1).cast("decimal(18,4)").alias("quantity"),
        F.col("reserve").alias("raw_cost"),
        F.col("reserve").alias("burdened_cost"),
        F.col("reserve").alias("denom_raw_cost"),
        provision_comment("cost_budget", "revenue_budget", "revenue_to_date", "booked_reserve", "reserve").alias("expenditure_comment"),
        F.col("project_number").alias("attribute1"),
        F.col("project_type").alias("attribute2"),
        F.concat(text_or_empty(number_text("project_revenue")), F.lit(";"),
                 text_or_empty(number_text("invoice_revenue"))).alias("attribute3"),
        number_text("revenue_to_date").alias("attribute4"),
        number_text("revenue_budget").alias("attribute5"),
        number_text("cost_budget").alias("attribute6"),
        number_text("booked_reserve").alias("attribute7"),
        period_label(as_of).alias("attribute8"),
        F.lit(batch).alias("attribute9"),
        number_text("reserve").alias("attribute10"),
        F.lit(ELIGIBLE).alias("status"),
        F.lit("P").alias("transaction_status_code"),
        F.lit("Y").alias("unmatched_negative_txn_flag"),
        F.lit(ctx.user_id).cast("long").alias("created_by"),
        as_of.alias("creation_date"),
        F.lit(ctx.user_id).cast("long").alias("last_updated_by"),
        as_of.alias("last_update_date"),
    )
    return interface_layout(rows)


@dataclass
class ProvisionRun:
    """Outputs of one provision run: per-project outcomes and the new interface snapshot."""

    outcomes: DataFrame
    interface_rows: DataFrame
    actions: DataFrame


def warranty_provision_run(tables: Tables, ctx: RunContext, filters: ProjectFilters = ProjectFilters(),
                           skip_projects: DataFrame | None = None, halt_on: Column | None = None,
                           store=None) -> ProvisionRun:
    """Accrue the reserve of every eligible project and stage one posting per POST project.

    A project whose posting key has a failed row reuses that row's reference
    (the row is overwritten); others get new references above every existing
    one. ``skip_projects`` (project_id, outcome) replaces the outcome of
    projects that must not post, e.g. those with pending postings; ``halt_on``
    (or ``ctx.halt_on_first_error``) halts every project after the first
    failed one, before anything is staged.

    ``store`` (a fresh run folder unless given) keeps the project-grain reserve table (``reserve``)
    once, so the staged rows, the snapshot and the outcomes all start from it.
    """
    store = store or RunStore(new_run_folder(tables.spark, "warranty_provision_run"))
    today = store.keep(apply_skips(project_reserve_today(tables, ctx, filters), ctx, skip_projects, halt_on), "reserve")
    staged = provision_rows(today, tables.ref_codes, ctx)
    snapshot, actions = staging_upsert(tables.interface_rows, staged, ctx, store)
    outcomes = today.join(
        actions.select("project_id", "is_retry", "orig_transaction_reference", F.col("raw_cost").alias("_posted")),
        "project_id", "left",
    )
    return ProvisionRun(outcomes=outcomes, interface_rows=snapshot, actions=actions)


def reserve_rerun_check(tables: Tables, ctx: RunContext, store=None) -> DataFrame:
    """What a second run on the same day would post after a clean import of the first.

    The first run's staged rows are marked CREATED (as a clean import leaves
    them) and the reserve is evaluated again on that snapshot.
    """
    store = store or RunStore(new_run_folder(tables.spark, "reserve_rerun_check"))
    first = warranty_provision_run(tables, ctx, store=store)
    posted_refs = first.actions.select("orig_transaction_reference").withColumn("_posted", F.lit(True))
    after_import = first.interface_rows.join(posted_refs, "orig_transaction_reference", "left").withColumn(
        "status", F.when(F.col("_posted"), F.lit("CREATED")).otherwise(F.col("status"))
    ).drop("_posted")
    after_import = store.keep(after_import, "interface_rows_after_import")
    second = project_reserve_today(tables.replace(interface_rows=after_import), ctx)
    return first.outcomes.select("project_id", _posted_amount().alias("first_reserve")).join(
        second.select("project_id", _posted_amount().alias("second_reserve")), "project_id", "left",
    )


def _posted_amount() -> Column:
    """The reserve a run posts: the reserve for POST, else nothing (0.00)."""
    return F.when(F.col("outcome") == F.lit("POST"), F.col("reserve")).otherwise(zero_money())
