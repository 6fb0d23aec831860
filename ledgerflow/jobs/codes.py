"""Code list jobs: active lookups and code tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import code_token
from ledgerflow.functions.lookups import active_lookups as active
from ledgerflow.jobs.common import context, tables


def active_lookups(spark: SparkSession, data_dir: str, lookup_type: str = "WARRANTY_PRJ_TYPES", **ctx) -> DataFrame:
    """Enabled codes of one type with both activity tests for the run day."""
    return active(tables(spark, data_dir).lookups, lookup_type, context(**ctx)).select(
        "lookup_type", "lookup_code", "language", "meaning", "active_raw", "active_day"
    )


def code_tokens(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The n-th non-empty token of each lookup code."""
    return tables(spark, data_dir).lookups.select(
        "lookup_type", "lookup_code", "language", code_token("lookup_code", n).alias("token")
    )
