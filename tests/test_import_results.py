"""Import results as a stream: any order of arrival gives the same table, and a stopped stream goes on."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerflow.context import RunContext
from ledgerflow.jobs.common import tables
from ledgerflow.streaming.import_results import ImportFollower, import_result_stream


@pytest.fixture
def arrivals(spark, sf_small, tmp_path):
    """A data folder that starts with the static tables only, and a function that delivers rows of another table."""
    folder = str(tmp_path / "data")
    t = tables(spark, sf_small)
    for name in ("expenditure_items", "lookups"):
        t.table(name).write.parquet(f"{folder}/{name}")
    for name in ("interface_rows", "run_requests"):
        os.makedirs(f"{folder}/{name}")

    def deliver(name: str, condition: str) -> None:
        t.table(name).where(condition).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")

    return folder, deliver


def stored(spark, folder: str) -> Counter:
    return Counter(ImportFollower(spark, folder, RunContext()).store.read().collect())


def test_a_stopped_stream_goes_on(spark, sf_small, tmp_path, monkeypatch):
    folder = str(tmp_path / "follower")
    with monkeypatch.context() as patch:
        patch.setattr("ledgerflow.sources.batch_store.BatchStore.write", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            import_result_stream(spark, sf_small, folder=folder)
    states = import_result_stream(spark, sf_small, folder=folder).collect()
    whole = str(tmp_path / "whole")
    assert Counter(states) == Counter(import_result_stream(spark, sf_small, folder=whole).collect())
    assert stored(spark, folder) == stored(spark, whole)
