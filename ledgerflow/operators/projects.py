"""Project selection: filters, eligibility, the warranty task and sub-project links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.columns import code_token
from ledgerflow.functions.lookups import active_raw
from ledgerflow.sources.tables import project_tasks, ref_kind


def optional_equal(c: str, value: str | None) -> Column:
    """``c = value``, or ``c IS NOT NULL`` when the parameter is None ("any").

    A NULL column never passes, with or without a parameter.
    """
    column = F.col(c)
    return column.isNotNull() if value is None else column == F.lit(value)


def operating_units(ref_codes: DataFrame) -> DataFrame:
    """One row per org: its unit short name (the first, if rows differ) and all its names.

    The reference codes may repeat a unit's row, with the same or another name.
    """
    units = ref_kind(ref_codes, "OPERATING_UNIT").where(F.col("code").isNotNull())
    return units.groupBy(F.col("code_id").alias("org_id")).agg(
        F.min("code").alias("unit_short_name"), F.collect_set("code").alias("unit_names"))


def of_unit(unit: str | None) -> Column:
    """Whether one of an org's unit names is ``unit``; any will do when that is None."""
    return F.lit(True) if unit is None else F.array_contains("unit_names", F.lit(unit))


def project_selection(projects: DataFrame, ref_codes: DataFrame, project_number: str | None = None,
                      project_type: str | None = None, unit: str | None = None) -> DataFrame:
    """Projects passing the optional number, type and unit filters, with the unit name."""
    units = operating_units(ref_codes)
    return (
        projects.where(optional_equal("project_number", project_number) & optional_equal("project_type", project_type))
        .join(units, "org_id")
        .where(of_unit(unit))
    )


def eligible_projects(projects: DataFrame, ref_codes: DataFrame, lookups: DataFrame, lookup_type: str,
                      ctx: RunContext, project_number: str | None = None, project_type: str | None = None,
                      unit: str | None = None) -> DataFrame:
    """Approved, non-template projects of a listed type for their operating unit.

    The type must exist for the project's org, and an enabled lookup code of
    ``lookup_type``, active at midnight of the run day on its raw bounds, must
    carry the type as meaning and the unit short name as its first token.
    Comparisons are exact.
    """
    types = ref_kind(ref_codes, "PROJECT_TYPE").select(F.col("code").alias("project_type"), "org_id")
    listed = lookups.where(
        (F.col("lookup_type") == F.lit(lookup_type)) & (F.col("enabled_flag") == F.lit("Y")) & active_raw(ctx)
    ).select(F.col("meaning").alias("project_type"), code_token("lookup_code", 1).alias("listed_unit"))
    selected = project_selection(
        projects.where((F.col("project_status_code") == F.lit("APPROVED")) & (F.col("template_flag") == F.lit("N"))),
        ref_codes, project_number, project_type, unit,
    )
    return (
        selected.join(types, ["project_type", "org_id"], "left_semi")
        .join(listed.withColumnRenamed("project_type", "listed_type"),
              (F.col("project_type") == F.col("listed_type")) & F.expr("array_contains(unit_names, listed_unit)"), "left_semi")
        .drop("unit_names")
    )


def only_match(items: str | Column, predicate, field: str) -> Column:
    """``field`` of the only element of a nested list matching ``predicate``; NULL for none or several."""
    matched = F.filter(items, predicate)
    return F.when(F.size(matched) == F.lit(1), F.try_element_at(matched, F.lit(1))[field])


def warranty_task_id(task_number: str) -> Column:
    """The id of the project's only task numbered ``task_number``, else NULL, from its own task list."""
    return only_match("tasks", lambda t: t["task_number"] == F.lit(task_number), "task_id")


def warranty_task(projects: DataFrame, task_number: str) -> DataFrame:
    """One row per project: the id of its only task numbered ``task_number``, else NULL.

    A project's tasks are nested in its own row and project ids are unique, so
    the test runs inside the row: no explode, shuffle or join.
    """
    return projects.select("project_id", warranty_task_id(task_number).alias("task_id"))


def subproject_links(projects: DataFrame) -> DataFrame:
    """Parent-child links: a parent task named 'Sub Project' whose number is a child's number.

    One level only; a parent with two such tasks for one child gives two rows.
    """
    tasks = project_tasks(projects).where(F.col("task_name") == F.lit("Sub Project"))
    children = projects.select(
        F.col("project_id").alias("child_project_id"),
        F.col("project_number").alias("child_project_number"),
        F.col("org_id").alias("child_org_id"),
    )
    return tasks.join(children, tasks["task_number"] == children["child_project_number"]).select(
        F.col("project_id").alias("parent_project_id"), "task_id", "child_project_id",
        "child_project_number", "child_org_id",
    )
