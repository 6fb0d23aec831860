"""Salary totals per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import run_folder, tables
from ledgerflow.operators import salary as SA
from ledgerflow.sinks import write_lines, write_table


def department_salary(spark: SparkSession, data_dir: str, department_id: int | None = None) -> DataFrame:
    """Salary total for one department, or for each department."""
    return SA.department_salary(tables(spark, data_dir).people, department_id)


def salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per department with its salary total; writes the lines as text."""
    report = SA.salary_report(tables(spark, data_dir).people)
    folder = run_folder(spark, "salary_report")
    written = write_table(report, folder, "totals")
    write_lines(written.select("line"), folder, "salary_report")
    return written
