"""Ledger accounts: resolving account strings, balances, and status requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import MONEY, zero_money
from ledgerflow.sources.tables import account_balances

ENABLE, DISABLE = "Y", "N"


def account_requests(run_requests: DataFrame) -> DataFrame:
    """Status requests: account string and wanted flag, in request order."""
    return run_requests.where(F.col("program") == F.lit("ACCOUNT_STATUS")).select(
        "request_id", F.col("argument1").alias("account_string"), F.col("argument2").alias("requested_flag")
    )


def resolve_account(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each request's account string matched exactly to one account id and its stored flag."""
    by_string = accounts.groupBy(F.col("concatenated_segments").alias("account_string")).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.any_value("code_combination_id").alias("_id"),
        F.any_value("enabled_flag").alias("_flag"),
    )
    joined = requests.join(by_string, "account_string", "left")
    found = F.coalesce(F.col("_matches"), F.lit(0))
    single = found == 1
    return joined.select(
        *requests.columns,
        F.when(single, F.lit("FOUND")).when(found == 0, F.lit("NOT_FOUND")).otherwise(F.lit("AMBIGUOUS")).alias("resolution"),
        F.when(single, F.col("_id")).alias("code_combination_id"),
        F.when(single, F.col("_flag")).alias("enabled_flag"),
    )


def latest_open_period(periods: DataFrame) -> DataFrame:
    """Each ledger's open, non-adjustment periods with the latest start date; repeated rows once."""
    open_ = periods.where((F.col("closing_status") == F.lit("O")) & (F.col("adjustment_period_flag") == F.lit("N")))
    latest = open_.groupBy("ledger_id").agg(F.max("start_date").alias("start_date"))
    return open_.join(latest, ["ledger_id", "start_date"], "left_semi").select(
        "ledger_id", "period_name", "start_date"
    ).distinct()


def account_balance(accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Balance of each account over each ledger's latest open period, netted across ledgers.

    NULL when the account has no entry in such a period. The period list is a
    semi join, so a repeated period row cannot multiply an entry.
    """
    entries = account_balances(accounts).join(
        latest_open_period(periods).select("ledger_id", "period_name"), ["ledger_id", "period_name"], "left_semi"
    )
    z = zero_money()
    net = (F.coalesce("begin_balance_dr", z) - F.coalesce("begin_balance_cr", z)
           + F.coalesce("period_net_dr", z) - F.coalesce("period_net_cr", z))
    sums = entries.groupBy("code_combination_id").agg(F.sum(net).cast(MONEY).alias("balance"))
    return accounts.select("code_combination_id").join(sums, "code_combination_id", "left")


def _judge(state, flag, balance, resolution):
    """Outcome and error code of a request given the account state before it."""
    blocked = F.coalesce(balance != F.lit(0), F.lit(False))
    outcome = (
        F.when(resolution == F.lit("NOT_FOUND"), F.lit("NOT_FOUND"))
        .when(resolution == F.lit("AMBIGUOUS"), F.lit("AMBIGUOUS"))
        .when(~F.coalesce(flag.isin(ENABLE, DISABLE), F.lit(False)), F.lit("INVALID_FLAG"))
        .when((flag == F.lit(ENABLE)) & F.coalesce(state == F.lit(ENABLE), F.lit(False)), F.lit("ALREADY_ENABLED"))
        .when(flag == F.lit(ENABLE), F.lit("APPLIED"))
        .when(F.coalesce(state == F.lit(DISABLE), F.lit(False)), F.lit("ALREADY_DISABLED"))
        .when(blocked, F.lit("BALANCE_EXISTS"))
        .otherwise(F.lit("APPLIED"))
    )
    return outcome


def error_code(outcome, flag):
    return (
        F.when((outcome == F.lit("NOT_FOUND")) & (flag == F.lit(ENABLE)), F.lit(-20005))
        .when((outcome == F.lit("NOT_FOUND")) & (flag == F.lit(DISABLE)), F.lit(-20006))
        .when(outcome == F.lit("ALREADY_ENABLED"), F.lit(-20001))
        .when(outcome == F.lit("ALREADY_DISABLED"), F.lit(-20002))
        .when(outcome == F.lit("BALANCE_EXISTS"), F.lit(-20001))
        .otherwise(F.lit(None)).cast("int")
    )


def resolved_requests(run_requests: DataFrame, accounts: DataFrame, periods: DataFrame) -> DataFrame:
    resolved = resolve_account(account_requests(run_requests), accounts)
    return resolved.join(account_balance(accounts, periods), "code_combination_id", "left")


def account_request_outcomes(run_requests: DataFrame, accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Outcome of each request judged against the stored flag only (no ordering effects)."""
    r = resolved_requests(run_requests, accounts, periods)
    outcome = _judge(F.col("enabled_flag"), F.col("requested_flag"), F.col("balance"), F.col("resolution"))
    return r.withColumn("outcome", outcome)


# Requests of one account are scanned in request-id ranges of this width, so
# an account named by very many requests is spread over many window partitions.
REQUEST_RANGE_WIDTH = 1 << 16


def state_before_requests(found: DataFrame, effect: Column, range_width: int = REQUEST_RANGE_WIDTH) -> DataFrame:
    """Add ``state_before``: the last non-NULL ``effect`` of the account's earlier requests, else its stored flag.

    A running ``last(..., ignorenulls)`` in request order, computed in two
    levels so no account gathers into one task: the last effect of each
    (account, id range) is a grouped aggregate; a window over an account's
    ranges (one row per range) carries the effect into each range; a window
    within each (account, range) finishes the scan.
    """
    keyed = found.withColumns({
        "_effect": effect,
        "_range": F.floor(F.col("request_id") / F.lit(range_width)).cast("long"),
    })
    per_range = keyed.groupBy("code_combination_id", "_range").agg(
        F.max(F.when(F.col("_effect").isNotNull(), F.struct("request_id", "_effect"))).alias("_last")
    )
    earlier_ranges = Window.partitionBy("code_combination_id").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_range.select(
        "code_combination_id", "_range",
        F.last(F.col("_last._effect"), ignorenulls=True).over(earlier_ranges).alias("_carried"),
    )
    earlier = Window.partitionBy("code_combination_id", "_range").orderBy("request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return keyed.join(carried, ["code_combination_id", "_range"]).withColumn(
        "state_before",
        F.coalesce(F.last("_effect", ignorenulls=True).over(earlier), F.col("_carried"), F.col("enabled_flag")),
    ).drop("_effect", "_range", "_carried")


def account_status_change(run_requests: DataFrame, accounts: DataFrame, periods: DataFrame,
                          range_width: int = REQUEST_RANGE_WIDTH) -> DataFrame:
    """Judge requests in request order, each seeing the state left by earlier ones.

    Balances do not change between requests, so each request's effect on the
    state is known on its own: Y sets Y; N sets N unless a non-zero balance
    blocks it; anything else changes nothing. The state before a request is the
    last such effect among earlier requests of the account, else the stored
    flag: a running scan (``state_before_requests``) rather than a loop.
    """
    r = resolved_requests(run_requests, accounts, periods)
    flag = F.col("requested_flag")
    blocked = F.coalesce(F.col("balance") != F.lit(0), F.lit(False))
    effect = (
        F.when(flag == F.lit(ENABLE), F.lit(ENABLE))
        .when((flag == F.lit(DISABLE)) & ~blocked, F.lit(DISABLE))
    )
    # Only resolved requests carry state; unresolved ones (NULL id) are judged
    # without a window, so they never gather into one window partition.
    found = state_before_requests(r.where(F.col("code_combination_id").isNotNull()), effect, range_width)
    unresolved = r.where(F.col("code_combination_id").isNull()).withColumn("state_before", F.lit(None).cast("string"))
    judged = found.unionByName(unresolved)
    outcome = _judge(F.col("state_before"), flag, F.col("balance"), F.col("resolution"))
    judged = judged.withColumn("outcome", outcome)
    return judged.withColumn("error_code", error_code(F.col("outcome"), flag))


def account_flag_update(accounts: DataFrame, judged: DataFrame, ctx: RunContext) -> DataFrame:
    """The next accounts snapshot: the flag of each account's last APPLIED request.

    Update time and user are set on changed accounts; every other value, and
    every other account, passes through.
    """
    applied = judged.where(F.col("outcome") == F.lit("APPLIED")).groupBy("code_combination_id").agg(
        F.max_by("requested_flag", "request_id").alias("_new_flag")
    )
    joined = accounts.join(applied, "code_combination_id", "left")
    hit = F.col("_new_flag").isNotNull()
    return joined.withColumns({
        "enabled_flag": F.when(hit, F.col("_new_flag")).otherwise(F.col("enabled_flag")),
        "last_update_date": F.when(hit, ctx.as_of_col()).otherwise(F.col("last_update_date")),
        "last_updated_by": F.when(hit, F.lit(ctx.user_id).cast("long")).otherwise(F.col("last_updated_by")),
    }).select(*accounts.columns)
