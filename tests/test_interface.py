"""Batch transfer and import reconciliation against row-by-row brute forces over the tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from ledgerflow.operators.enrichment import rejection_reasons
from ledgerflow.sources.tables import read_table

LINE_KEY = ["org_id", "project_id", "task_id", "expenditure_type", "transaction_source", "batch_name",
            "orig_transaction_reference"]
EXPORT_ORDER = ["transaction_source", "batch_name", "project_id", "task_id", "orig_transaction_reference"]


def _sort_key(row):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in EXPORT_ORDER)


def transfer_brute_force(rows):
    status = {r["orig_transaction_reference"]: r["status"] for r in rows}
    message = {r["orig_transaction_reference"]: r["status_message"] for r in rows}
    eligible = [r for r in rows if r["status"] == "ELIGIBLE"]
    for r in eligible:
        if any(r[c] is None for c in LINE_KEY):
            status[r["orig_transaction_reference"]] = "ERROR"
            message[r["orig_transaction_reference"]] = "Incomplete line key"
    batches = defaultdict(list)
    for r in rows:
        batches[(r["transaction_source"], r["batch_name"])].append(r)
    failed = {b for b, members in batches.items()
              if any(r["status"] == "ELIGIBLE" for r in members)
              and any(status[r["orig_transaction_reference"]] == "ERROR" for r in members)}
    out = {}
    exported = []
    for r in eligible:
        ref = r["orig_transaction_reference"]
        if (r["transaction_source"], r["batch_name"]) in failed:
            if status[ref] == "ELIGIBLE":
                status[ref] = "ERROR"
                message[ref] = message[ref] if message[ref] is not None else "Batch sibling failed"
            out[ref] = (status[ref], message[ref])
        elif status[ref] == "ELIGIBLE":
            exported.append(r)
            out[ref] = ("READY", message[ref])
        else:
            out[ref] = (status[ref], message[ref])
    start = max([0] + [r[c] for r in rows for c in ("outbound_txn_interface_id", "interface_id") if r[c] is not None])
    return out, sorted(exported, key=_sort_key), start


def reconcile_brute_force(rows, requests, items, reasons):
    imports = [q for q in requests if q["program"] == "TXN_IMPORT"]
    latest = {}
    for q in imports:
        key = (q["argument1"], q["argument2"])
        if key not in latest or q["request_id"] > latest[key]["request_id"]:
            latest[key] = q

    def ok(q):
        return (q["concurrent_request_id"] is not None and q["concurrent_request_id"] > 0
                and (q["phase"] or "").upper() == "COMPLETE" and (q["status"] or "").upper() == "NORMAL")

    rejected = {(r["transaction_source"], r["batch_name"]) for r in rows if r["outbound_status_code"] == "R"}
    posted = {}
    for it in items:
        key = (it["transaction_source"], it["attribute9"], it["orig_transaction_reference"])
        if key not in posted or it["expenditure_item_id"] > posted[key]["expenditure_item_id"]:
            posted[key] = it
    out = {}
    for r in rows:
        batch = (r["transaction_source"], r["batch_name"])
        if r["status"] != "READY" or batch not in latest:
            continue
        item = posted.get((r["transaction_source"], r["batch_name"], str(r["orig_transaction_reference"])))
        ids = (item["expenditure_id"], item["expenditure_item_id"]) if item else (None, None)
        if not ok(latest[batch]):
            out[r["orig_transaction_reference"]] = ("ERROR", r["transaction_status_code"], r["transaction_rejection_code"],
                                                    "Import failed", r["expenditure_id"], r["expenditure_item_id"])
        elif batch not in rejected or (r["outbound_txn_interface_id"] is None and item):
            out[r["orig_transaction_reference"]] = ("CREATED", "S", None, None, *ids)
        elif r["outbound_txn_interface_id"] is not None:
            out[r["orig_transaction_reference"]] = ("ERROR", r["outbound_status_code"], r["outbound_rejection_code"],
                                                    reasons.get(r["outbound_rejection_code"]),
                                                    r["expenditure_id"], r["expenditure_item_id"])
        else:
            out[r["orig_transaction_reference"]] = ("ERROR", r["transaction_status_code"],
                                                    r["transaction_rejection_code"], "Not posted by the import",
                                                    r["expenditure_id"], r["expenditure_item_id"])
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_outbound_export_matches_brute_force(spark, request, folder):
    from ledgerflow.operators.staging import OUTBOUND_COLUMNS, outbound_export

    rows_df = read_table(spark, request.getfixturevalue(folder), "interface_rows")
    rows = [r.asDict() for r in rows_df.collect()]
    failed = {(r["transaction_source"], r["batch_name"]) for r in rows if r["status"] == "ERROR"}
    expected = sorted((r for r in rows if r["status"] == "ELIGIBLE"
                       and (r["transaction_source"], r["batch_name"]) not in failed), key=_sort_key)
    start = max([0] + [r[c] for r in rows for c in ("outbound_txn_interface_id", "interface_id") if r[c] is not None])
    out = {r["orig_transaction_reference"]: r.asDict() for r in outbound_export(rows_df).collect()}
    assert list(outbound_export(rows_df).columns) == OUTBOUND_COLUMNS
    assert set(out) == {r["orig_transaction_reference"] for r in expected}
    ids = [out[r["orig_transaction_reference"]]["txn_interface_id"] for r in expected]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and all(i > start for i in ids)
    for r in expected:
        row = out[r["orig_transaction_reference"]]
        for c in OUTBOUND_COLUMNS:
            if c == "txn_interface_id":
                continue
            assert row[c] == (None if c in {f"attribute{i}" for i in range(3, 8)} else r[c]), c
