"""Expenditure items: loading, date tests and date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import period_label, report_date_label, week_ending
from ledgerflow.sources.tables import unique_items

LATE_AFTER_DAYS = 90


def item_issue(late_after_days: int = LATE_AFTER_DAYS):
    """Why an item's costs cannot be used, first rule that applies; NULL when usable."""
    late = F.col("creation_date") > F.timestamp_add("DAY", F.lit(late_after_days), F.col("expenditure_item_date"))
    return (
        F.when(F.coalesce(F.size("cost_lines"), F.lit(0)) <= 0, F.lit("NO_COST_LINE"))
        .when(F.col("raw_cost").isNull(), F.lit("NULL_RAW_COST"))
        .when(F.col("transaction_source").isNull(), F.lit("NULL_SOURCE"))
        .when(late, F.lit("LATE"))
    )


def expenditure_items_load(items: DataFrame) -> DataFrame:
    """Items once per id with their cost-line count and usability issue."""
    return unique_items(items).withColumns({
        "n_cost_lines": F.coalesce(F.size("cost_lines"), F.lit(0)).cast("int"),
        "issue": item_issue(),
    })


def date_in_range(c: str, date_from: dt.date | None, date_to: dt.date | None):
    """Calendar-day range test, inclusive; a missing bound selects nothing.

    Written as a timestamp range on the raw column so the bounds reach the
    Parquet scan as pushed filters.
    """
    if date_from is None or date_to is None:
        return F.lit(False)
    lo = F.lit(f"{date_from.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(date_to + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(c) >= lo) & (F.col(c) < hi)


def item_date_range(items: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    """Items once per id dated within ``date_from``..``date_to`` by calendar day."""
    return unique_items(
        items.where(date_in_range("expenditure_item_date", date_from, date_to))
        .select("expenditure_item_id", "expenditure_item_date")
    )


def item_week_ending(items: DataFrame) -> DataFrame:
    return unique_items(items.select("expenditure_item_id", "expenditure_item_date")).select(
        "expenditure_item_id", week_ending("expenditure_item_date").alias("week_ending")
    )


def item_date_labels(items: DataFrame) -> DataFrame:
    return unique_items(items.select("expenditure_item_id", "expenditure_item_date")).select(
        "expenditure_item_id",
        period_label("expenditure_item_date").alias("period"),
        report_date_label("expenditure_item_date").alias("report_date"),
    )
