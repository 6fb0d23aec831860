"""Ledger account jobs: resolving requests, balances and bulk status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import context, run_folder, tables, typed
from ledgerflow.operators import accounts as A
from ledgerflow.sinks import write_table


def resolve_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status request's account string as one account id and its stored flag."""
    t = tables(spark, data_dir)
    return A.resolve_account(A.account_requests(t.run_requests), t.gl_accounts).select(
        "request_id", "resolution", "code_combination_id", "enabled_flag"
    )


def latest_open_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's latest open, non-adjustment period."""
    return A.latest_open_period(tables(spark, data_dir).gl_periods)


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of each account over each ledger's latest open period."""
    t = tables(spark, data_dir)
    return A.account_balance(t.gl_accounts, t.gl_periods)


def account_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each request against the stored flag, without ordering effects."""
    t = tables(spark, data_dir)
    return A.account_request_outcomes(t.run_requests, t.gl_accounts, t.gl_periods).select("request_id", "outcome")


def account_status_change(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """Judge requests in order and apply the accepted ones; writes the next accounts snapshot."""
    t = tables(spark, data_dir)
    judged = A.account_status_change(t.run_requests, t.gl_accounts, t.gl_periods)
    folder = run_folder(spark, "account_status_change")
    written = write_table(typed(judged, "request_id bigint, code_combination_id bigint, outcome string, "
                                        "error_code int, balance decimal(18,2), requested_flag string"),
                          folder, "outcomes")
    write_table(A.account_flag_update(t.gl_accounts, written, context(**ctx)), folder, "gl_accounts")
    return written.drop("requested_flag")


def account_flag_update(spark: SparkSession, data_dir: str, **ctx) -> DataFrame:
    """The next accounts snapshot after the applied requests; writes it."""
    t = tables(spark, data_dir)
    judged = A.account_status_change(t.run_requests, t.gl_accounts, t.gl_periods)
    folder = run_folder(spark, "account_flag_update")
    written = write_table(A.account_flag_update(t.gl_accounts, judged, context(**ctx)), folder, "gl_accounts")
    return written.select("code_combination_id", "enabled_flag", "last_update_date", "last_updated_by")
