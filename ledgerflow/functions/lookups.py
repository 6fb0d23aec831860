"""Dimension lookups with exactly-one semantics, and active code lists.

A lookup function that fetches one row returns NULL both when no row matches
and when several do. ``exactly_one`` reproduces that as an aggregate over the
dimension followed by a left join, so the fact side never multiplies and a
repeated key never picks an arbitrary value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext


def exactly_one(dim: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key of ``dim`` that occurs exactly once, with its values.

    Keys held by several rows are dropped, so a left join to the result gives
    NULL for them as for a missing key. The aggregate is partial before the
    shuffle, so a hot key costs no more than a cold one.
    """
    counted = dim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"),
        *[F.any_value(v).alias(v) for v in values],
    )
    return counted.where(F.col("_matches") == 1).drop("_matches")


def lookup(fact: DataFrame, dim: DataFrame, on: dict[str, str], values: dict[str, str]) -> DataFrame:
    """Add ``values`` (dim column -> output name) to ``fact`` by an exactly-one lookup.

    ``on`` maps fact columns to dim key columns. The row count of ``fact`` never
    changes; NULL or unmatched keys give NULL values.
    """
    dim_keys = list(on.values())
    single = exactly_one(dim, dim_keys, list(values))
    renamed = single.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(dim_keys)],
        *[F.col(v).alias(out) for v, out in values.items()],
    )
    cond = None
    for i, fact_col in enumerate(on):
        c = fact[fact_col] == renamed[f"_k{i}"]
        cond = c if cond is None else cond & c
    joined = fact.join(renamed, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(dim_keys))])


def active_raw(ctx: RunContext, start: str = "start_date_active", end: str = "end_date_active") -> Column:
    """Active today with raw bounds compared to midnight; NULL bounds are open.

    A code that starts later on the run day is not active under this test.
    """
    midnight = ctx.midnight_col()
    return (F.coalesce(F.col(start), midnight) <= midnight) & (midnight <= F.coalesce(F.col(end), midnight))


def active_day(ctx: RunContext, start: str = "start_date_active", end: str = "end_date_active") -> Column:
    """Active today with both bounds truncated to their day; NULL bounds are open."""
    today = ctx.today_col()
    return (F.coalesce(F.to_date(F.col(start)), today) <= today) & (today <= F.coalesce(F.to_date(F.col(end)), today))


def active_lookups(lookups: DataFrame, lookup_type: str, ctx: RunContext) -> DataFrame:
    """Enabled codes of one type with both activity tests for the run day."""
    return lookups.where(
        (F.col("lookup_type") == F.lit(lookup_type)) & (F.col("enabled_flag") == F.lit("Y"))
    ).select(
        "lookup_type", "lookup_code", "language", "meaning", "description", "tag",
        active_raw(ctx).alias("active_raw"),
        active_day(ctx).alias("active_day"),
    )
