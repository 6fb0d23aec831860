"""Pairing lost postings with the items that they most likely became."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY
from ledgerflow.operators.review import posting_reconciliation
from ledgerflow.sinks import RunStore
from ledgerflow.sources.tables import unique_items

KEY = ["transaction_source", "project_id", "expenditure_type"]
MOST_DAYS = 31
PERCENT = 5


def lost_posting_matches(interface_rows: DataFrame, items: DataFrame, projects: DataFrame, store: RunStore) -> DataFrame:
    """Each posting that was created but never posted, with the unclaimed item that it pairs with, if any.

    A posting and an item of the same source, project and type may pair if
    their amounts differ by at most ``PERCENT`` percent and their days by at
    most ``MOST_DAYS``. The closest pair of all comes first, then the next one
    whose two sides are still free. Pairs that are the closest for both sides
    do not depend on any other, so each round accepts all of these at once.

    Dates are cut into ranges, so that a posting only meets items of its own
    and the neighbouring ranges.
    """
    review = store.keep(posting_reconciliation(interface_rows, items, projects), "reconciliation")
    of = lambda *results: review.where(F.col("result").isin(*results))
    span = F.floor(F.unix_date("day") / (MOST_DAYS + 1))
    lost = store.keep(interface_rows.join(of("NOT_POSTED").select("orig_transaction_reference"), "orig_transaction_reference", "left_semi").select(
        "orig_transaction_reference", *KEY, F.to_date("expenditure_item_date").alias("day"), "raw_cost"), "lost_postings")
    free = unique_items(items.select("expenditure_item_id", *KEY, F.to_date("expenditure_item_date").alias("item_day"), F.col("raw_cost").alias("item_cost"))).join(
        of("MANUAL", "UNKNOWN").select("expenditure_item_id"), "expenditure_item_id", "left_semi")
    near = lost.select("*", F.explode(F.array(span - 1, span, span + 1)).alias("span"))
    free = free.withColumn("span", F.floor(F.unix_date("item_day") / (MOST_DAYS + 1)))
    difference = F.col("item_cost") - F.col("raw_cost")
    days = F.abs(F.date_diff("item_day", "day"))
    pairs = store.keep(near.join(free, [*KEY, "span"]).where(
        (F.abs(difference) * 100 <= F.abs("raw_cost") * PERCENT) & (days <= MOST_DAYS)
    ).select(F.struct(
        F.abs(difference).alias("off"), days.alias("days"), "orig_transaction_reference", "expenditure_item_id",
        difference.cast(MONEY).alias("difference")).alias("pair")), "pairs_0")

    sides = ("orig_transaction_reference", "expenditure_item_id")
    accepted, rounds = None, 0
    while not pairs.isEmpty():
        rounds += 1
        best = [pairs.groupBy(F.col(f"pair.{side}").alias(side)).agg(F.min("pair").alias("pair")).select("pair") for side in sides]
        new = store.keep(best[0].join(best[1], "pair", "left_semi"), f"accepted_{rounds}")
        accepted = new if accepted is None else accepted.unionByName(new)
        for side in sides:
            pairs = pairs.withColumn(side, F.col(f"pair.{side}")).join(new.select(f"pair.{side}"), side, "left_anti").select("pair")
        pairs = store.keep(pairs, f"pairs_{rounds}")
    found = (pairs if accepted is None else accepted).select("pair.*")
    return lost.select("orig_transaction_reference").join(found, "orig_transaction_reference", "left").select(
        "orig_transaction_reference", "expenditure_item_id", F.col("difference").alias("amount_difference"), F.col("days").alias("days_apart"))
