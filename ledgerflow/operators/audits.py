"""Audits across the tables: the ledger against project costs, ids that lead nowhere, idle accounts, and labour by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import MONEY, QUANTITY, zero_money
from ledgerflow.functions.numbering import assign_positions
from ledgerflow.operators.accounts import account_balance
from ledgerflow.operators.measures import money_sum
from ledgerflow.sources.tables import account_balances, project_tasks, unique_items


def ledger_reconciliation(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """What project costs charged to each account and period, against the movement that the ledger shows.

    Lines ready for or accepted by the ledger debit one account and credit
    another. They are summed by account and period before the two sides meet.
    """
    lines = unique_items(items.select("expenditure_item_id", "cost_lines")).select(F.inline("cost_lines")).where(
        F.col("transfer_status_code").isin("V", "A") & F.col("gl_period_name").isNotNull())
    amount = F.coalesce("amount", zero_money())
    sides = lines.select(F.col("gl_period_name").alias("period_name"), F.inline(F.array(
        F.struct(F.col("dr_code_combination_id").alias("code_combination_id"), amount.alias("amount")),
        F.struct(F.col("cr_code_combination_id").alias("code_combination_id"), (-amount).cast(MONEY).alias("amount")))))
    key = ["code_combination_id", "period_name"]
    charged = sides.where("code_combination_id is not null").groupBy(*key).agg(F.sum("amount").cast(MONEY).alias("charged"))
    net = F.coalesce("period_net_dr", zero_money()) - F.coalesce("period_net_cr", zero_money())
    moved = account_balances(accounts).groupBy(*key).agg(F.sum(net).cast(MONEY).alias("moved"))
    project, ledger = F.coalesce("charged", zero_money()), F.coalesce("moved", zero_money())
    return charged.join(moved, key, "full").select(
        *key, project.alias("project_amount"), ledger.alias("ledger_amount"), (ledger - project).cast(MONEY).alias("difference"),
        F.when(F.col("moved").isNull(), "NOT_IN_LEDGER").when(F.col("charged").isNull(), "NOT_IN_PROJECTS")
        .when(ledger == project, "MATCHED").otherwise("DIFFERS").alias("result"))


REFERENCES = {  # the item column of each kind of id
    "JOB": "job_id", "SUPPLIER": "vendor_id", "PO_LINE": "po_line_id", "WIP_RESOURCE": "wip_resource_id",
    "INVENTORY_ITEM": "inventory_item_id", "PERSON": "incurred_by_person_id", "TASK": "task_id",
}


def broken_references(items: DataFrame, ref_codes: DataFrame, people: DataFrame, projects: DataFrame) -> DataFrame:
    """Ids on items that find no record or several, with the items and the cost behind them.

    Items are counted by id before the lookup, so an id that very many items
    carry is one row by then.
    """
    none = F.lit(None).cast("long")
    org = lambda kind: F.when(kind == "INVENTORY_ITEM", F.col("org_id"))
    carried = unique_items(items.select("expenditure_item_id", "org_id", "raw_cost", *REFERENCES.values())).select("raw_cost", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"), (F.col("org_id") if kind == "INVENTORY_ITEM" else none).alias("org_id"))
        for kind, column in REFERENCES.items()]))).where("id is not null")
    used = carried.groupBy("kind", "id", "org_id").agg(F.count("*").alias("n_items"), money_sum("raw_cost").alias("cost"))
    codes = ref_codes.where(F.col("kind").isin(*REFERENCES)).select("kind", F.col("code_id").alias("id"), org(F.col("kind")).alias("org_id"))
    records = codes.unionByName(people.select(F.lit("PERSON").alias("kind"), F.col("person_id").alias("id"), none.alias("org_id"))).unionByName(
        project_tasks(projects).select(F.lit("TASK").alias("kind"), F.col("task_id").alias("id"), none.alias("org_id")))
    counts = records.groupBy(*[F.col(c).alias(f"_{c}") for c in ("kind", "id", "org_id")]).agg(F.count("*").alias("n"))
    # An inventory item without an org names no record, so its null org must not meet another one.
    same_org = F.col("org_id").eqNullSafe(F.col("_org_id")) & ((F.col("kind") != "INVENTORY_ITEM") | F.col("org_id").isNotNull())
    found = used.join(counts, (F.col("kind") == F.col("_kind")) & (F.col("id") == F.col("_id")) & same_org, "left")
    return found.select("kind", "id", "org_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"), "n_items", "cost").where("n_records <> 1")


def dormant_accounts(accounts: DataFrame, periods: DataFrame, items: DataFrame, ctx: RunContext, idle_days: int = 90) -> DataFrame:
    """Every enabled account with its balance, the last day a project charged it, and whether it can be disabled."""
    named = items.select(F.to_date("expenditure_item_date").alias("day"), F.explode(F.array_distinct(F.flatten(F.array(
        "cost_lines.dr_code_combination_id", "cost_lines.cr_code_combination_id")))).alias("code_combination_id"))
    used = named.where("code_combination_id is not null").groupBy("code_combination_id").agg(F.max("day").alias("last_used"))
    shared = accounts.groupBy("concatenated_segments").agg((F.count("*") > 1).alias("shared"))
    enabled = accounts.where(F.col("enabled_flag") == F.lit("Y")).select("code_combination_id", "concatenated_segments")
    verdict = (
        F.when(F.col("balance") != 0, "HAS_BALANCE").when(F.col("last_used") >= F.date_sub(ctx.today_col(), idle_days), "IN_USE")
        .when(F.col("shared"), "SHARED_CODE").otherwise("DISABLE")
    )
    return enabled.join(account_balance(accounts, periods), "code_combination_id", "left").join(used, "code_combination_id", "left").join(
        shared, "concatenated_segments", "left").withColumn("verdict", verdict)


def disabling_requests(dormant: DataFrame, ctx: RunContext) -> DataFrame:
    """Requests, in the layout of run_requests, to disable the accounts that ``dormant_accounts`` proposes."""
    wanted = assign_positions(dormant.where("verdict = 'DISABLE'").select("code_combination_id", "concatenated_segments"), ["code_combination_id"])
    text = F.lit(None).cast("string")
    return wanted.select(
        F.col("position").alias("request_id"), F.lit("ACCOUNT_STATUS").alias("program"), F.col("concatenated_segments").alias("argument1"),
        F.lit("N").alias("argument2"), F.lit(None).cast("long").alias("concurrent_request_id"), text.alias("phase"), text.alias("status"),
        ctx.as_of_col().alias("requested_at"))


def department_labour_cost(items: DataFrame, people: DataFrame) -> DataFrame:
    """Labour hours and cost per month and department, by the department each person belonged to on the day worked.

    Work is summed by person and day first. Sorted together with the dated rows
    of the same person, each day takes the department of the last row before
    it, so no range join is needed and no person is a large group.
    """
    labour = unique_items(items.where(F.col("system_linkage_function").isin("ST", "OT")).select(
        "expenditure_item_id", F.col("incurred_by_person_id").alias("person_id"), F.to_date("expenditure_item_date").alias("day"),
        F.coalesce("quantity", F.lit(0)).alias("hours"), (F.col("system_linkage_function") == F.lit("OT")).alias("overtime"),
        F.coalesce("raw_cost", zero_money()).alias("cost")))
    days = labour.groupBy("person_id", "day").agg(
        F.sum("hours").alias("hours"), F.sum(F.when(F.col("overtime"), F.col("hours")).otherwise(0)).alias("overtime_hours"), F.sum("cost").alias("cost"))
    dated = people.select("person_id", F.to_date("effective_start_date").alias("day"), F.struct("effective_start_date", "department_id").alias("valid"))
    order = Window.partitionBy("person_id").orderBy("day", F.col("valid").asc_nulls_last())
    placed = days.unionByName(dated, allowMissingColumns=True).withColumn("valid", F.last("valid", ignorenulls=True).over(order)).where("hours is not null")
    return placed.groupBy(F.col("valid.department_id").alias("department_id"), F.trunc("day", "month").alias("month")).agg(
        F.count_distinct("person_id").alias("n_people"), F.sum("hours").cast(QUANTITY).alias("hours"),
        F.sum("overtime_hours").cast(QUANTITY).alias("overtime_hours"), F.sum("cost").cast(MONEY).alias("cost"))
