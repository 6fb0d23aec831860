"""Totals of each project together with all projects below it.

A project names its parent by number, so almost every project has one parent
and the hierarchy is a forest, apart from circles. Pointer doubling adds up a
forest of any depth in a logarithmic number of rounds. Two exceptions are
reduced to it. A circle becomes one node. Where several projects share the
number that children name, the number becomes a root of its own, and each of
those projects reaches its whole tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_run_folder
from ledgerflow.sinks import write_table

NODE = "struct<id: bigint, shared: boolean>"


def _stored(df: DataFrame) -> DataFrame:
    return write_table(df, new_run_folder(df.sparkSession, "program_totals"), "round")


def _node(project: str, shared: str = "false") -> Column:
    return F.struct(F.col(project).alias("id"), F.expr(shared).alias("shared"))


def _links(projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's one parent (node, up), and the projects that reach a shared number (node, below)."""
    numbers = projects.where(F.col("project_number").isNotNull()).groupBy(F.col("project_number").alias("parent_project_number")).agg(
        F.min("project_id").alias("first"), (F.count("*") > 1).alias("is_shared"))
    links = projects.join(numbers, "parent_project_number", "left").select(
        _node("project_id").alias("node"), F.when(F.col("first").isNotNull(), _node("first", "is_shared")).alias("up"))
    shared = numbers.where("is_shared").withColumn("below", _node("first", "true"))
    reach = projects.join(shared, projects["project_number"] == shared["parent_project_number"]).select(
        _node("project_id").alias("node"), "below")
    return links.unionByName(shared.select(F.col("below").alias("node"), F.lit(None).cast(NODE).alias("up"))), reach


def _circles(links: DataFrame) -> DataFrame:
    """The nodes on circles with the smallest node of their circle: node, circle.

    Following 2**k links from every node ends on ever fewer nodes. Once their
    number no longer falls, all are on circles.
    """
    ahead, ends = _stored(links.where("up is not null").withColumn("least", F.least("node", "up"))), None
    while True:
        found = ahead.select("up").distinct().count()
        if found == ends or not found:
            break
        ends = found
        further = ahead.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("least").alias("more"))
        ahead = _stored(ahead.join(further, "up").select("node", F.col("next").alias("up"), F.least("least", "more").alias("least")))
    around = _stored(ahead.join(ahead.select(F.col("up").alias("node")).distinct(), "node", "left_semi"))
    while True:  # until the smallest node is known all around each circle
        further = around.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("least").alias("more"))
        wider = _stored(around.join(further, "up").select(
            "node", F.col("next").alias("up"), F.least("least", "more").alias("least"), (F.col("more") < F.col("least")).alias("changed")))
        if wider.where("changed").isEmpty():
            return around.select("node", F.col("least").alias("circle"))
        around = wider.drop("changed")


def program_totals(projects: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``values`` summed over each project's program: project_id and the sums.

    ``projects`` has project_id, project_number and parent_project_number;
    ``values`` has one row per project_id. A program is the project and all
    that are reached from it through children, each once. Null and unknown
    parent numbers give no parent.
    """
    links, reach = _links(projects)
    links = _stored(links)
    circles = _circles(links)
    merged = _stored(links.select("node").join(circles, "node", "left").select("node", F.coalesce("circle", "node").alias("top")))
    tops = merged.select(F.col("node").alias("up"), F.col("top").alias("up_top"))
    own = values.select(_node("project_id").alias("node"), *columns)
    grouped = merged.join(own, "node", "left").groupBy("top").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    above = links.join(circles, "node", "left_anti").join(tops, "up").select(F.col("node").alias("top"), F.col("up_top").alias("up"))
    tree = _stored(grouped.join(above, "top", "left").withColumn("root", F.coalesce("up", "top")))
    # Which shared numbers each node reaches: from the projects of that number up to all that are above them.
    reach = _stored(reach.join(merged, "node").select("top", "below").distinct())

    while not tree.where("up is not null").isEmpty():
        gained = tree.where("up is not null").groupBy(F.col("up").alias("top")).agg(*[F.sum(c).alias(f"more_{c}") for c in columns])
        ahead = tree.select(F.col("top").alias("up"), F.col("up").alias("next"), F.col("root").alias("next_root"))
        reach = _stored(reach.unionByName(reach.join(tree.where("up is not null").select("top", "up"), "top").select(
            F.col("up").alias("top"), "below")).distinct())
        tree = _stored(tree.join(gained, "top", "left").join(ahead, "up", "left").select(
            "top", F.col("next").alias("up"), F.coalesce("next_root", "root").alias("root"),
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]))

    size = reach.count()
    while size:  # a shared number's tree can hold projects that reach further ones
        onward = reach.where("top.shared").select(F.col("top").alias("below"), F.col("below").alias("further"))
        reach = _stored(reach.unionByName(reach.join(onward, "below").select("top", F.col("further").alias("below"))).distinct())
        size, before = reach.count(), size
        if size == before:
            break

    # The trees of shared numbers do not overlap. A project that reaches the tree it lies in is counted there.
    reached = reach.join(tree.select(F.col("top").alias("below"), *columns), "below").groupBy("top").agg(
        *[F.sum(c).alias(f"more_{c}") for c in columns])
    inside = reach.select("top", F.col("below").alias("root"), F.lit(True).alias("inside"))
    totals = tree.join(inside, ["top", "root"], "left").join(reached, "top", "left").select("top", *[
        (F.when(F.col("inside"), F.lit(0)).otherwise(F.col(c)) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns])
    return merged.where("not node.shared").join(totals, "top").select(F.col("node.id").alias("project_id"), *columns)
