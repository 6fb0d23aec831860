"""Expenditure items stored in buckets of their id, so that jobs need not shuffle them again.

Nearly every job first collapses re-delivered items, which takes a shuffle of
the largest table on the item id. Rows of one id lie in one bucket here, so that
step runs inside each bucket. Ids are spread evenly, so a project with a
large share of all items lies in all buckets, and its sums are added up there
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ITEM_ID = "expenditure_item_id"


def store_items(items: DataFrame, table: str, buckets: int | None = None, path: str | None = None) -> DataFrame:
    """Add ``items`` to the catalog table ``table``, which is created if need be, and return all that it holds.

    Later deliveries need the same number of ``buckets`` (by default the
    session's shuffle partitions); repeated items may be added, as every job
    counts them once. ``path`` sets where a new table's files lie.
    """
    spark = items.sparkSession
    writer = items.write.mode("append").bucketBy(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), ITEM_ID)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)
