"""Shared helpers of the jobs: tables, run context, run folders and SQL texts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.context import DEFAULT_AS_OF, RunContext
from ledgerflow.session import new_run_folder
from ledgerflow.sources.tables import Tables

SQL_DIR = os.path.dirname(__file__)
# Folders of the library that keep reference SQL beside their queries.
SQL_DIRS = (SQL_DIR, os.path.join(os.path.dirname(SQL_DIR), "streaming"))


def tables(spark: SparkSession, data: str | Tables) -> Tables:
    """The tables of a data folder; tables given as such, e.g. from a catalog or an earlier run, are used as they are."""
    return data if isinstance(data, Tables) else Tables(spark, data)


def context(as_of: dt.datetime = DEFAULT_AS_OF, **settings) -> RunContext:
    return RunContext(as_of=as_of, **settings)


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def sql_text(name: str) -> str:
    """The reference SQL of a job (DuckDB dialect), kept beside the job as ``<name>.sql``."""
    for folder in SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise FileNotFoundError(f"no reference SQL for {name!r}")


def typed(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast ``df`` to ``columns`` ('name type, ...'), in that order."""
    from pyspark.sql import functions as F

    from ledgerflow.sources.schemas import ddl_fields

    return df.select(*[F.col(n).cast(t).alias(n) for n, t in ddl_fields(columns)])
