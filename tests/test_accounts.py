"""Bulk account status changes against a request-at-a-time brute force.

The brute force walks the requests in id order and keeps each account's
state in a dictionary, which is what the set-based job must reproduce.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import accounts as A
from ledgerflow.sources.schemas import GL_ACCOUNTS, GL_PERIODS, RUN_REQUESTS
from ledgerflow.sources.tables import read_table

ERROR_CODES = {
    ("NOT_FOUND", "Y"): -20005, ("NOT_FOUND", "N"): -20006,
    ("ALREADY_ENABLED", "Y"): -20001, ("ALREADY_DISABLED", "N"): -20002, ("BALANCE_EXISTS", "N"): -20001,
}


def brute_force(requests, accounts, periods):
    open_periods = [p for p in periods if p["closing_status"] == "O" and p["adjustment_period_flag"] == "N"]
    latest = {}
    for p in open_periods:
        if p["ledger_id"] not in latest or p["start_date"] > latest[p["ledger_id"]]:
            latest[p["ledger_id"]] = p["start_date"]
    current = {(p["ledger_id"], p["period_name"]) for p in open_periods if p["start_date"] == latest[p["ledger_id"]]}

    def balance(account):
        total = None
        for b in account["balances"]:
            if (b["ledger_id"], b["period_name"]) in current:
                parts = [b["begin_balance_dr"], b["begin_balance_cr"], b["period_net_dr"], b["period_net_cr"]]
                dr1, cr1, dr2, cr2 = (x if x is not None else Decimal(0) for x in parts)
                total = (total or Decimal(0)) + dr1 - cr1 + dr2 - cr2
        return total

    by_string = defaultdict(list)
    for a in accounts:
        by_string[a["concatenated_segments"]].append(a)
    state = {a["code_combination_id"]: a["enabled_flag"] for a in accounts}
    out = {}
    for r in sorted((r for r in requests if r["program"] == "ACCOUNT_STATUS"), key=lambda r: r["request_id"]):
        matches = by_string.get(r["argument1"], []) if r["argument1"] is not None else []
        flag = r["argument2"]
        ccid, bal = None, None
        if not matches:
            outcome = "NOT_FOUND"
        elif len(matches) > 1:
            outcome = "AMBIGUOUS"
        else:
            ccid, bal = matches[0]["code_combination_id"], balance(matches[0])
            if flag not in ("Y", "N"):
                outcome = "INVALID_FLAG"
            elif flag == "Y":
                outcome = "ALREADY_ENABLED" if state[ccid] == "Y" else "APPLIED"
            elif state[ccid] == "N":
                outcome = "ALREADY_DISABLED"
            elif bal is not None and bal != 0:
                outcome = "BALANCE_EXISTS"
            else:
                outcome = "APPLIED"
            if outcome == "APPLIED":
                state[ccid] = flag
        out[r["request_id"]] = (ccid, outcome, ERROR_CODES.get((outcome, flag)), bal)
    return out


def spark_result(judged):
    return {
        r["request_id"]: (r["code_combination_id"], r["outcome"], r["error_code"], r["balance"])
        for r in judged.select("request_id", "code_combination_id", "outcome", "error_code", "balance").collect()
    }


def _norm(result):
    return {k: (c, o, e, None if b is None else Decimal(b).normalize()) for k, (c, o, e, b) in result.items()}


T0 = dt.datetime(2025, 1, 1)


def made_up_tables(spark):
    """Accounts, periods and requests made up for the test, with odd rows."""
    periods = [
        (1, "FEB-25", dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 28), "N", "O"),
        (1, "MAR-25", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 31), "N", "O"),
        (1, "MAR-25", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 31), "N", "O"),  # repeated row
        (1, "ADJ-25", dt.datetime(2025, 4, 1), None, "Y", "O"),  # adjustment period is never current
        (2, "MAR-25", dt.datetime(2025, 3, 1), None, None, "O"),  # NULL flag: not a current period
        (2, "FEB-25", dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 28), "N", "O"),
    ]
    zero = Decimal("0.00")

    def account(ccid, text, flag, balances):
        segs = text.split("-") + [None] * 11
        return (ccid, text, *segs[:11], flag, T0, 0, balances)

    accounts = [
        account(10, "01-100-A", "Y", [(1, "MAR-25", Decimal("5.00"), zero, zero, zero)]),
        account(11, "01-100-B", "Y", [(1, "MAR-25", Decimal("5.00"), Decimal("5.00"), None, None)]),
        account(12, "01-100-C", "N", [(1, "FEB-25", Decimal("7.00"), zero, zero, zero)]),
        account(13, "01-100-D", "Y", []),
        account(14, "01-100-D", "N", []),  # shares its string with 13
        account(15, "01-100-E", "y", [(2, "FEB-25", Decimal("1.00"), zero, zero, zero)]),
    ]
    requests = []
    rid = 100
    hot = ["N", "Y", "N", "N", "Y", "Y", "X", None, "N", "Y"] * 3
    for flag in hot:  # one account named by most requests
        rid += 7
        requests.append((rid, "ACCOUNT_STATUS", "01-100-B", flag, None, None, None, T0))
    for text, flag in [("01-100-A", "N"), ("01-100-A", "Y"), ("01-100-C", "N"), ("01-100-C", "Y"),
                       ("01-100-D", "Y"), ("01-100-Z", "N"), (None, "Y"), (" 01-100-A", "N"),
                       ("01-100-E", "N"), ("01-100-E", "Y"), ("01-100-E", "N")]:
        rid += 3
        requests.append((rid, "ACCOUNT_STATUS", text, flag, None, None, None, T0))
    requests.append((rid + 1, "TXN_IMPORT", "01-100-A", "N", 5, "Complete", "Normal", T0))
    return (
        spark.createDataFrame(requests, RUN_REQUESTS),
        spark.createDataFrame(accounts, GL_ACCOUNTS),
        spark.createDataFrame(periods, GL_PERIODS),
    )


@pytest.mark.parametrize("range_width", [A.REQUEST_RANGE_WIDTH, 10, 1])
def test_made_up_requests_match_brute_force(spark, range_width):
    requests, accounts, periods = made_up_tables(spark)
    judged = A.account_status_change(requests, accounts, periods, range_width=range_width)
    expected = brute_force([r.asDict() for r in requests.collect()],
                           [r.asDict(recursive=True) for r in accounts.collect()],
                           [r.asDict() for r in periods.collect()])
    assert _norm(spark_result(judged)) == _norm(expected)
    outcomes = {o for _, o, _, _ in expected.values()}
    assert {"NOT_FOUND", "AMBIGUOUS", "INVALID_FLAG", "ALREADY_ENABLED", "ALREADY_DISABLED",
            "BALANCE_EXISTS", "APPLIED"} <= outcomes


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("range_width", [A.REQUEST_RANGE_WIDTH, 3])
def test_table_requests_match_brute_force(spark, request, folder, range_width):
    data_dir = request.getfixturevalue(folder)
    requests = read_table(spark, data_dir, "run_requests")
    accounts = read_table(spark, data_dir, "gl_accounts")
    periods = read_table(spark, data_dir, "gl_periods")
    judged = A.account_status_change(requests, accounts, periods, range_width=range_width)
    expected = brute_force([r.asDict() for r in requests.collect()],
                           [r.asDict(recursive=True) for r in accounts.collect()],
                           [r.asDict() for r in periods.collect()])
    assert _norm(spark_result(judged)) == _norm(expected)


def test_flag_update_applies_last_applied_request(spark):
    from ledgerflow.context import RunContext

    requests, accounts, periods = made_up_tables(spark)
    judged = A.account_status_change(requests, accounts, periods)
    updated = {r["code_combination_id"]: r for r in A.account_flag_update(accounts, judged, RunContext(user_id=7)).collect()}
    before = {r["code_combination_id"]: r for r in accounts.collect()}
    expected = brute_force([r.asDict() for r in requests.collect()],
                           [r.asDict(recursive=True) for r in accounts.collect()],
                           [r.asDict() for r in periods.collect()])
    last_applied = {}
    for rid in sorted(expected):
        ccid, outcome, _, _ = expected[rid]
        if outcome == "APPLIED":
            last_applied[ccid] = next(r["argument2"] for r in requests.collect() if r["request_id"] == rid)
    assert set(updated) == set(before)
    for ccid, row in updated.items():
        if ccid in last_applied:
            assert row["enabled_flag"] == last_applied[ccid]
            assert row["last_updated_by"] == 7
        else:
            assert row.asDict(recursive=True) == before[ccid].asDict(recursive=True)
