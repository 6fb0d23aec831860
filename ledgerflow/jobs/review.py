"""Reviews that reconcile what was staged, posted, invoiced and reserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import context, run_folder, tables, typed
from ledgerflow.operators import audits, matching, review
from ledgerflow.sinks import RunStore, write_table


def posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, doubled, unconfirmed and unknown postings."""
    t = tables(spark, data_dir)
    return review.posting_reconciliation(t.interface_rows, t.expenditure_items, t.projects)


def uncounted_invoices(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Invoices whose revenue reaches no project's reserve, and why."""
    t = tables(spark, data_dir)
    return review.uncounted_invoices(t.invoices, t.projects, t.ref_codes, t.lookups, context(**ctx))


def reserve_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warranty reserve's movements and balances per project and month."""
    t = tables(spark, data_dir)
    return review.reserve_rollforward(t.interface_rows, t.expenditure_items, t.projects)


def lost_posting_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of postings marked created but never posted: the unclaimed item that each most likely is."""
    t = tables(spark, data_dir)
    return matching.lost_posting_matches(
        t.interface_rows, t.expenditure_items, t.projects, RunStore(run_folder(spark, "lost_posting_matches")))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project costs charged to each account and period, against the ledger's own movement."""
    t = tables(spark, data_dir)
    return audits.ledger_reconciliation(t.expenditure_items, t.gl_accounts)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on items that resolve to no record or to several, and so leave names blank in the reports."""
    t = tables(spark, data_dir)
    return audits.broken_references(t.expenditure_items, t.ref_codes, t.people, t.projects)


def dormant_accounts(spark: SparkSession, data_dir: str, idle_days: int = 90, **ctx) -> DataFrame:
    """Which enabled accounts can be disabled; writes the requests that account_status_change reads."""
    t, c = tables(spark, data_dir), context(**ctx)
    folder = run_folder(spark, "dormant_accounts")
    found = write_table(audits.dormant_accounts(t.gl_accounts, t.gl_periods, t.expenditure_items, c, idle_days), folder, "accounts")
    write_table(audits.disabling_requests(found, c), folder, "run_requests")
    return typed(found, "code_combination_id bigint, balance decimal(18,2), last_used date, verdict string")


def department_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour hours and cost per department and month, by the department valid on the day worked."""
    t = tables(spark, data_dir)
    return audits.department_labour_cost(t.expenditure_items, t.people)
