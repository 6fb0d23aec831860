"""Unique, increasing numbers in a total order, without a single-task window.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id`` depends on how the rows happen to be
partitioned. Here the rows are range-partitioned on the order key (sampling
spreads even a hot prefix over many tasks), numbered within each sorted
partition, and shifted by the row counts of the partitions before them. The
per-partition table has one row per partition, so its size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_positions(df: DataFrame, order: Sequence[str | Column], position: str = "position") -> DataFrame:
    """Add ``position``: the 1-based rank of each row in ``order`` (ascending, NULLs first).

    ``order`` must be a total order (end it with a unique column) for the
    result not to depend on partitioning. The numbered rows are checkpointed
    to the shared checkpoint folder, so the range bounds and the per-partition
    numbering are fixed once and survive a lost executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [c.asc_nulls_first() for c in order_cols]
    numbered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(_PARTITION_SHIFT))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("long"))
        .select("_part", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
        .drop("_part", "_local", "_offset")
    )
