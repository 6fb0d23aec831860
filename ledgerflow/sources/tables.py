"""Reading the input tables and their flat views.

The inputs are Parquet, one folder or file per table. Nested lists (tasks,
classes, budget lines, draft items, distributions, cost lines, balances) are
flattened with ``inline`` only where an operator needs the child rows; Catalyst
prunes the struct fields it does not use.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import TABLE_SCHEMAS, ddl_fields


def table_path(root: str, name: str, exists=os.path.exists) -> str:
    """``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    candidate = os.path.join(root, f"{name}.parquet")
    return candidate if exists(candidate) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema, on any file system Spark reads."""

    def exists(path: str) -> bool:
        jvm = spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)

    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name, exists))


def catalog_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """A catalog table with the columns and types of ``schema``; further columns are left out."""
    return spark.table(name).select(*[F.col(c).cast(t).alias(c) for c, t in ddl_fields(schema)])


class Tables:
    """The input tables of one data folder, or of one catalog schema, read lazily with fixed schemas.

    ``Tables(spark, "/data/ledger")`` reads Parquet, ``Tables(spark,
    catalog="finance")`` the catalog tables finance.projects and so on, in any
    format that Spark's catalog knows. Every job takes a ``Tables`` in place of
    its data folder. Any table can be replaced by passing a DataFrame, e.g. a snapshot written
    by an earlier run: ``Tables(spark, root, interface_rows=new_snapshot)``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, catalog: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self._overrides = overrides

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.catalog is not None:
            return catalog_table(self.spark, f"{self.catalog}.{name}", TABLE_SCHEMAS[name])
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and no data folder is set")
        return read_table(self.spark, self.root, name)

    def replace(self, **overrides: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(overrides)
        return Tables(self.spark, self.root, self.catalog, **merged)

    @cached_property
    def lookups(self) -> DataFrame:
        return self.table("lookups")

    @cached_property
    def ref_codes(self) -> DataFrame:
        return self.table("ref_codes")

    @cached_property
    def gl_periods(self) -> DataFrame:
        return self.table("gl_periods")

    @cached_property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @cached_property
    def budget_versions(self) -> DataFrame:
        return self.table("budget_versions")

    @cached_property
    def draft_revenues(self) -> DataFrame:
        return self.table("draft_revenues")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @cached_property
    def people(self) -> DataFrame:
        return self.table("people")

    @cached_property
    def expenditure_items(self) -> DataFrame:
        return self.table("expenditure_items")

    @cached_property
    def interface_rows(self) -> DataFrame:
        return self.table("interface_rows")

    @cached_property
    def gl_accounts(self) -> DataFrame:
        return self.table("gl_accounts")

    @cached_property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")


# ---------------------------------------------------------------- flat views


def ref_kind(ref_codes: DataFrame, kind: str) -> DataFrame:
    """Reference codes of one kind (OPERATING_UNIT, JOB, SUPPLIER, ...)."""
    return ref_codes.where(F.col("kind") == F.lit(kind)).select("code_id", "org_id", "code", "name")


def project_tasks(projects: DataFrame) -> DataFrame:
    """One row per task of a project: project_id, task_id, task_number, task_name."""
    return projects.select("project_id", F.inline("tasks"))


def project_classes(projects: DataFrame) -> DataFrame:
    """One row per class of a project: project_id, class_category, class_code."""
    return projects.select("project_id", F.inline("classes"))


def budget_lines(versions: DataFrame) -> DataFrame:
    """One row per budget line, keyed by its version and project."""
    return versions.select("budget_version_id", "project_id", F.inline("lines"))


def unique_items(items: DataFrame) -> DataFrame:
    """Expenditure items once per id.

    Rows that repeat an item id are identical re-deliveries, so any one of them
    stands for the item. The shuffle is on the item id, which has no hot values.
    """
    return items.dropDuplicates(["expenditure_item_id"])


def unique_drafts(drafts: DataFrame) -> DataFrame:
    """Draft revenues once per (project, draft number); repeated rows are copies."""
    return drafts.dropDuplicates(["project_id", "draft_revenue_num"])


def item_cost_lines(items: DataFrame, *item_columns: str) -> DataFrame:
    """One row per cost line of each (already deduplicated) item.

    Identical repeated cost lines each give a row. Items without lines drop out.
    """
    cols = list(item_columns) or ["expenditure_item_id"]
    return items.select(*cols, F.inline("cost_lines"))


def account_balances(accounts: DataFrame) -> DataFrame:
    """One row per balance entry of each account."""
    return accounts.select("code_combination_id", F.inline("balances"))
