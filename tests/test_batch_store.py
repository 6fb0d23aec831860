"""The interface table stored by batch: what an update changes, what it leaves, and what a failed one leaves."""

from __future__ import annotations

import glob
import os

import pytest
from ledgerflow.jobs.common import tables
from ledgerflow.jobs.interface import interface_store_update
from ledgerflow.sources.batch_store import BatchStore

BATCH = ["transaction_source", "batch_name"]


def files(folder: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/rows/**/*.parquet", recursive=True)}


def test_a_failed_write_leaves_the_table(spark, sf_small, tmp_path, monkeypatch):
    rows, store = tables(spark, sf_small).interface_rows, BatchStore(spark, str(tmp_path))
    store.write(rows)
    monkeypatch.setattr(store.current, "commit", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.write(rows.limit(5))
    assert store.read().count() == rows.count()
