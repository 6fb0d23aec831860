"""Physical plan checks: no Python evaluation, no cartesian products, no window without a partition key,
and filters and column pruning that reach the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerflow.context import RunContext
from ledgerflow.jobs import report
from ledgerflow.jobs.common import tables
from ledgerflow.jobs.items import FIRST_DAY, LAST_DAY
from ledgerflow.operators.measures import project_cost_total
from ledgerflow.plans import report as RP
from ledgerflow.plans.provision import ProjectFilters

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def keys_of_whole_items(text: str) -> set[str]:
    """The keys by which a formatted plan shuffles rows that hold more than ids."""
    return {re.search(r"Arguments: hashpartitioning\((\w+)#", b).group(1) for b in text.split("\n\n")
            if re.match(r"\s*\(\d+\) Exchange", b) and "raw_cost_rate" in b}


def test_report_union_shuffles_whole_lines_by_project_and_item_only(spark, sf_small):
    t, rng = tables(spark, sf_small), RP.ReportRange(FIRST_DAY, LAST_DAY)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        direct, child = (lines(t, ProjectFilters(), rng) for lines in (RP.report_direct_lines, RP.report_child_lines))
        text = plan_text(RP.report_union(direct, child, t, RunContext()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert keys_of_whole_items(text) == {"project_id", "_item"}


def shuffles_of_whole_items_by_id(df) -> list[int]:
    """The partition numbers of the shuffles by item that ran for ``df`` on rows with more than ids."""
    df.collect()
    text = plan_text(df)
    ran = set(re.findall(r"\bExchange \((\d+)\)", text.split("Initial Plan")[0]))
    blocks = [b for b in text.split("\n\n") if "raw_cost_rate" in b and (m := re.match(r"\s*\((\d+)\) Exchange", b)) and m.group(1) in ran]
    return [int(n) for b in blocks for n in re.findall(r"hashpartitioning\(_item#\w+, (\d+)\)", b)]


def test_report_union_shuffles_whole_lines_by_id_twice(spark, sf_small):
    """Once for the lines and once for their keys: Spark does not share a shuffle of unnested rows."""
    t, rng = tables(spark, sf_small), RP.ReportRange(FIRST_DAY, LAST_DAY)
    direct, child = (lines(t, ProjectFilters(), rng) for lines in (RP.report_direct_lines, RP.report_child_lines))
    assert len(shuffles_of_whole_items_by_id(RP.report_union(direct, child, t, RunContext()))) == 2


def test_report_union_shuffles_whole_items_once(spark, sf_small):
    """Not before their lines are enriched, to find re-delivered items, nor once for each line."""
    found = report.report_union(spark, sf_small)
    assert len(shuffles_of_whole_items_by_id(found)) == 1
    t, rng = tables(spark, sf_small), RP.ReportRange(FIRST_DAY, LAST_DAY)
    direct, child = (lines(t, ProjectFilters(), rng) for lines in (RP.report_direct_lines, RP.report_child_lines))
    unnested = RP.report_union(direct, child, t, RunContext()).select(*found.columns)
    assert "hashpartitioning(expenditure_item_id" not in plan_text(found) and "hashpartitioning(expenditure_item_id" in plan_text(unnested)
    assert sorted(map(str, found.collect())) == sorted(map(str, unnested.collect()))


def window_partition_keys(text: str) -> list[str]:
    """The partition-key list of every Window node in a formatted plan."""
    found = []
    for block in text.split("\n\n"):
        if ") Window" not in block:
            continue
        args = next(line for line in block.splitlines() if line.startswith("Arguments: "))[len("Arguments: "):]
        groups, depth, start = [], 0, 0
        for i, ch in enumerate(args):
            if ch == "[":
                depth += 1
                if depth == 1:
                    start = i + 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(args[start:i])
        found.append(groups[1].strip())
    return found
