"""Read-only reviews of what the posting jobs booked: lost postings, uncounted invoices and the reserve's movements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import MONEY, WIDE_MONEY, amount_malformed, exact_amount, zero_money
from ledgerflow.operators.measures import excluded_invoice_types, manual_reserve_items
from ledgerflow.sources.tables import ref_kind, unique_items

PROVISION, COST, CHARGE = "Warranty Provision", "Warranty Cost", "Warranty Charge"
CREATED = "CREATED"
POSTING = ["transaction_source", "batch_name", "reference"]


def posting_reconciliation(interface_rows: DataFrame, items: DataFrame, projects: DataFrame) -> DataFrame:
    """Staged postings against posted items, in both directions.

    One row per interface row that is created or has a matching item (same
    source, batch and reference), and one per posted item without an interface
    row. Items are reduced to one row per posting before the join, so a
    reference posted many times is pre-aggregated.
    """
    posted = unique_items(items.where(F.col("transaction_source").isin(PROVISION, COST)).select(
        "expenditure_item_id", "project_id", "transaction_source", F.col("attribute9").alias("batch_name"),
        F.col("orig_transaction_reference").alias("reference"), "raw_cost", "attribute1"))
    staged = interface_rows.select(
        "transaction_source", "batch_name", F.col("orig_transaction_reference").cast("string").alias("reference"),
        "orig_transaction_reference", "status", F.col("raw_cost").alias("staged_amount"))
    per_posting = posted.dropna(subset=POSTING).groupBy(*POSTING).agg(
        F.max("expenditure_item_id").alias("expenditure_item_id"), F.count(F.lit(1)).alias("n_items"),
        F.sum("raw_cost").cast(MONEY).alias("posted_amount"))

    created = F.coalesce(F.col("status") == F.lit(CREATED), F.lit(False))
    equal = F.coalesce(F.col("staged_amount") == F.col("posted_amount"), F.lit(False))
    found = staged.join(per_posting, POSTING, "left").where(created | F.col("n_items").isNotNull())
    forward = found.select(
        "transaction_source", "orig_transaction_reference", "expenditure_item_id",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"), "staged_amount", "posted_amount",
        F.when(F.col("n_items").isNull(), "NOT_POSTED").when(F.col("n_items") > 1, "POSTED_TWICE")
        .when(~created, "NOT_CONFIRMED").when(~equal, "AMOUNT_DIFFERS").otherwise("MATCHED").alias("result"))

    numbers = projects.select("project_id", "project_number")
    by_hand = F.coalesce(F.coalesce("attribute1", F.lit("X")) != F.col("project_number"), F.lit(False))
    backward = posted.join(staged.select(*POSTING), POSTING, "left_anti").join(numbers, "project_id", "left").select(
        "transaction_source", F.lit(None).cast("long").alias("orig_transaction_reference"), "expenditure_item_id",
        F.lit(1).cast("long").alias("n_items"), F.lit(None).cast(MONEY).alias("staged_amount"),
        F.col("raw_cost").cast(MONEY).alias("posted_amount"), F.when(by_hand, "MANUAL").otherwise("UNKNOWN").alias("result"))
    return forward.unionByName(backward)


def uncounted_invoices(invoices: DataFrame, projects: DataFrame, ref_codes: DataFrame, lookups: DataFrame,
                       ctx: RunContext) -> DataFrame:
    """Invoices whose revenue counts for no project, with the first reason that applies.

    ``likely_project_id`` is the only project whose number equals the invoice's
    once case and surrounding blanks are ignored. Every join is with a table
    that is unique in its key, so no invoice is repeated.
    """
    sources = ref_kind(ref_codes, "INVOICE_SOURCE").where(F.col("name") != F.lit(ctx.excluded_invoice_source)).select(
        F.col("code_id").alias("batch_source_id"), F.lit(True).alias("_source")).distinct()
    excluded = excluded_invoice_types(ref_codes, lookups, ctx).withColumn("_excluded", F.lit(True))
    numbers = projects.select("project_number", F.lit(True).alias("_known")).distinct()
    own = projects.select("project_number", "org_id", F.lit(True).alias("_own")).distinct()
    alike = projects.groupBy(F.lower(F.trim("project_number")).alias("_alike")).agg(
        F.min("project_id").alias("_id"), F.count(F.lit(1)).alias("_several"))
    amount = F.aggregate(
        F.filter("distributions", lambda d: d["account_class"] == F.lit("REV")), F.lit(Decimal("0.00")).cast(WIDE_MONEY),
        lambda total, d: (total + F.coalesce(d["amount"], zero_money())).cast(WIDE_MONEY))
    rows = (
        invoices.select(
            "customer_trx_id", "org_id", "project_number", "batch_source_id", "cust_trx_type_id", "complete_flag",
            F.coalesce(amount, zero_money()).cast(MONEY).alias("amount"), F.lower(F.trim("project_number")).alias("_alike"))
        .join(sources, "batch_source_id", "left").join(excluded, ["cust_trx_type_id", "org_id"], "left")
        .join(numbers, "project_number", "left").join(own, ["project_number", "org_id"], "left").join(alike, "_alike", "left")
    )
    reason = (
        F.when(~F.col("complete_flag").eqNullSafe(F.lit("Y")), "INCOMPLETE").when(F.col("_source").isNull(), "SOURCE")
        .when(F.col("_excluded").isNotNull(), "EXCLUDED_TYPE").when(F.col("_known").isNull(), "NO_PROJECT")
        .when(F.col("_own").isNull(), "OTHER_ORG")
    )
    return rows.select(
        "customer_trx_id", reason.alias("reason"), F.when(F.col("_several") == 1, F.col("_id")).alias("likely_project_id"), "amount"
    ).where(F.col("reason").isNotNull())


def reserve_rollforward(interface_rows: DataFrame, items: DataFrame, projects: DataFrame) -> DataFrame:
    """Opening balance, movements and closing balance of each project's reserve, per month with a movement.

    Created provision postings accrue, items booked by hand adjust, and created
    cost charges use the reserve. Each sum is rounded once. An amount text that
    is not a number adds nothing and is counted as unreadable. Movements are
    aggregated to months first, so the running balance is over a project's
    months, however many postings it has.
    """
    month = F.trunc(F.col("expenditure_item_date").cast("date"), "month").alias("month")
    none = F.lit(0).cast("decimal(28,10)")

    def movements(rows: DataFrame, **amounts) -> DataFrame:
        kinds = [F.coalesce(amounts.get(k, none), none).cast("decimal(28,10)").alias(k) for k in ("accrued", "adjusted", "used")]
        return rows.select("project_id", month, *kinds, amounts.get("unreadable", F.lit(False)).alias("unreadable"))

    created = interface_rows.where(F.col("status") == F.lit(CREATED))
    accrued = movements(created.where(F.col("transaction_source") == F.lit(PROVISION)),
                        accrued=exact_amount("attribute10"), unreadable=amount_malformed("attribute10"))
    used = movements(created.where((F.col("transaction_source") == F.lit(COST)) & (F.col("expenditure_type") == F.lit(CHARGE))),
                     used=F.col("raw_cost"))
    by_hand = movements(manual_reserve_items(items, projects, source=PROVISION, extra=("expenditure_item_date",)),
                        adjusted=F.col("raw_cost"))
    months = accrued.unionByName(used).unionByName(by_hand).groupBy("project_id", "month").agg(
        *[F.round(F.sum(k), 2).cast(MONEY).alias(k) for k in ("accrued", "adjusted", "used")],
        F.count_if("unreadable").alias("unreadable"))
    so_far = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("accrued") + F.col("adjusted") - F.col("used")
    closing = F.sum(change).over(so_far)
    return months.withColumn("closing", closing.cast(MONEY)).select(
        "project_id", "month", (F.col("closing") - change).cast(MONEY).alias("opening"), "accrued", "adjusted", "used",
        "closing", "unreadable")
