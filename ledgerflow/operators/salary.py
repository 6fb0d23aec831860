"""Salary totals per department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, number_text, text_or_empty


def department_salary(people: DataFrame, department_id: int | None = None) -> DataFrame:
    """Salary total per department, or for one department.

    Every people row counts. The total ignores NULL salaries and is NULL when
    none is set. The NULL department is listed with a NULL total. A single
    department is a global aggregate, so an unknown one still gives a row.
    """
    if department_id is not None:
        return people.where(F.col("department_id") == F.lit(department_id)).agg(
            F.lit(department_id).cast("long").alias("department_id"),
            F.sum("salary").cast(MONEY).alias("total_salary"),
        )
    totals = people.groupBy("department_id").agg(F.sum("salary").cast(MONEY).alias("total_salary"))
    return totals.withColumn(
        "total_salary", F.when(F.col("department_id").isNull(), F.lit(None).cast(MONEY)).otherwise(F.col("total_salary"))
    )


def salary_report(people: DataFrame) -> DataFrame:
    """One line of text per department: 'Department ID: <id>- Total Salary: <total>'."""
    totals = department_salary(people)
    line = F.concat(
        F.lit("Department ID: "), text_or_empty("department_id"),
        F.lit("- Total Salary: "), text_or_empty(number_text("total_salary")),
    )
    return totals.withColumn("line", line)
