"""The expenditure report: XML round trip, empty report, and the union law."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.jobs.common import tables
from ledgerflow.plans import report as RP
from ledgerflow.plans.provision import ProjectFilters
from ledgerflow.sinks import write_document


def read_document(path: str) -> str:
    parts = sorted(glob.glob(os.path.join(path, "*", "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def write_xml(spark, report) -> ET.Element:
    folder = tempfile.mkdtemp(prefix="report-xml-")
    records = RP.report_xml_records(report).select("record")
    path = write_document(spark, RP.xml_head(), records, RP.xml_tail(), folder, "doc")
    return ET.fromstring(read_document(path))


def test_xml_reads_back_with_one_record_per_row(spark, sf_small):
    t = tables(spark, sf_small)
    rng = RP.ReportRange(dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    report = RP.expenditure_report(t, RunContext(), ProjectFilters(), rng)
    rows = report.collect()
    root = write_xml(spark, report)
    assert root.tag == "WARRANTY_REPORT"
    records = list(root)
    assert len(records) == len(rows) > 0
    assert all(len(list(r)) == 28 for r in records)
    assert [c.tag for c in records[0]] == RP.XML_TAGS
    by_id = sorted((r.find("EXPENDITURE_ITEM_ID").text, r.find("COST_AMOUNT").text or "") for r in records)
    expected = sorted((str(r["expenditure_item_id"]), "" if r["cost_amount"] is None else str(r["cost_amount"]))
                      for r in rows)
    assert by_id == expected
    dates = {r.find("EXPENDITURE_ITEM_DATE").text for r in records}
    assert all(len(d) == 11 and d[2] == "-" and d[6] == "-" and d[3:6].isupper() for d in dates)


def test_xml_escapes_markup(spark):
    # A made-up report row whose text holds markup characters.
    report = spark.createDataFrame(
        [(1, "P&<\x011\x1f>")], "expenditure_item_id long, project_number string"
    )
    for c in RP.REPORT_COLUMNS:
        if c not in report.columns:
            dtype = "timestamp_ntz" if c == "expenditure_item_date" else "string"
            report = report.withColumn(c, F.lit(None).cast(dtype))
    root = write_xml(spark, report.select(*RP.REPORT_COLUMNS))
    assert root[0].find("PROJECT_NUMBER").text == "P&<1>"


def test_empty_report_still_has_its_root(spark, sf_small):
    t = tables(spark, sf_small)
    report = RP.expenditure_report(t, RunContext(), ProjectFilters(), RP.ReportRange(None, None))
    assert report.count() == 0
    root = write_xml(spark, report)
    assert root.tag == "WARRANTY_REPORT" and len(list(root)) == 0


def test_union_has_no_more_rows_than_its_parts(spark, odd_dir):
    t = tables(spark, odd_dir)
    rng = RP.ReportRange(dt.date(2023, 1, 1), dt.date(2025, 3, 6))
    direct = RP.report_direct_lines(t, ProjectFilters(), rng)
    child = RP.report_child_lines(t, ProjectFilters(), rng)
    union = RP.report_union(direct, child, t, RunContext())
    assert union.count() <= direct.count() + child.count()
    assert union.count() == union.distinct().count()
    report = RP.expenditure_report(t, RunContext(), ProjectFilters(), rng)
    assert Counter(map(tuple, union.collect())) == Counter(map(tuple, report.collect()))


def test_compressed_document_is_one_gzip_file(spark):
    folder = tempfile.mkdtemp(prefix="report-gzip-")
    body = spark.range(1000).selectExpr("concat('<r>', id, '</r>') AS record").repartition(3)
    path = write_document(spark, "<doc>", body, "</doc>", folder, "doc", "gzip")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "*", "part-*"))))
    root = ET.fromstring(gzip.decompress(data))
    assert sorted(int(r.text) for r in root) == list(range(1000))
    assert len(data) < 10_000
