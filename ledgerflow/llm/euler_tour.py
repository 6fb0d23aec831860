"""Subtree totals of trees of any shape and depth, by the Euler-tour technique.

A walk around a tree enters and leaves each node once. Links from each step to
the next are local to a node, its first child and its next sibling; ranking
that list gives every step its position. The steps of a subtree then lie side
by side, so that its total is the difference of two running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbering import assign_positions
from ledgerflow.llm.common import stored

CHUNK_BITS = 16  # running sums are taken in chunks of 2 ** 16 positions, then over one row a chunk


def ranked_list(links: DataFrame) -> DataFrame:
    """How much of a linked list comes before each element: element, before.

    ``links`` has element, following (null at the end) and weight, all long.
    Each round, every element takes over the link and the weight of the one
    that it points to, which doubles its reach; rounds grow with the logarithm
    of the list's length. No two elements point to the same one, so no key is hot.
    """
    reach = stored(links.select("element", "following", F.col("weight").alias("rest")), "list")
    while not reach.where("following is not null").isEmpty():
        onward = reach.select(F.col("element").alias("following"), F.col("following").alias("next"), F.col("rest").alias("more"))
        moving = reach.where("following is not null").join(onward, "following")
        reach = stored(moving.select("element", F.col("next").alias("following"), (F.col("rest") + F.col("more")).alias("rest")).unionByName(
            reach.where("following is null")), "list")
    total = reach.agg(F.max("rest")).first()[0]
    return reach.select("element", (F.lit(total) - F.col("rest")).alias("before"))


def tour_positions(nodes: DataFrame) -> DataFrame:
    """Where the walk enters and leaves each node: node, parent, enter, leave, n_children.

    ``nodes`` has node and parent (structs of longs; null for the one root) and
    length, the number of steps that entering it takes, and leaving it.
    Children come in the order of their node. ``enter`` and ``leave`` are the
    positions before the first of these steps.
    """
    numbered = stored(assign_positions(nodes, ["parent", "node"], "number"), "tree")
    families = numbered.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), F.max("number").alias("last_child"))
    tree = stored(numbered.join(families, "node", "left"), "tree")
    above = tree.where("first_child is not null").select(
        F.col("node").alias("parent"), F.col("number").alias("parent_number"), F.col("last_child").alias("last_sibling"))
    enter, leave = lambda number: F.col(number) * 2, lambda number: F.col(number) * 2 + 1
    steps = tree.join(above, "parent", "left").select("length", F.inline(F.array(
        F.struct(enter("number").alias("element"), F.coalesce(enter("first_child"), leave("number")).alias("following")),
        F.struct(leave("number").alias("element"), F.when(F.col("number") < F.col("last_sibling"), enter("number") + 2).otherwise(
            leave("parent_number")).alias("following")))))
    places = ranked_list(steps.withColumnRenamed("length", "weight")).groupBy(F.shiftright("element", 1).alias("number")).agg(
        F.min("before").alias("enter"), F.max("before").alias("leave"))
    n_children = F.coalesce(F.col("last_child") - F.col("first_child") + 1, F.lit(0).cast("long"))
    return tree.join(places, "number").select("node", "parent", "enter", "leave", n_children.alias("n_children"))


def subtree_totals(steps: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """``values`` summed over each node's subtree, itself included: ``key`` and the totals under the same names.

    ``steps`` has a node's key, its positions enter and leave, and its values.
    """
    rows = steps.select(*key, F.inline(F.array(
        F.struct(F.col("enter").alias("position"), F.lit(-1).alias("sign"), *values),
        F.struct(F.col("leave").alias("position"), F.lit(1).alias("sign"), *[F.lit(0).cast("long").alias(v) for v in values]))))
    rows = rows.withColumn("chunk", F.shiftright("position", CHUNK_BITS))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("chunk").agg(*[F.sum(v).alias(v) for v in values]).select(
        "chunk", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    # A node's own values count after its entry and before its leaving, so they are part of its total.
    inside = Window.partitionBy("chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.join(chunks, "chunk").select(*key, "sign", *[
        (F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.col(f"{v}_before")).alias(v) for v in values])
    return running.groupBy(*key).agg(*[F.sum(F.col("sign") * F.col(v)).alias(v) for v in values])
