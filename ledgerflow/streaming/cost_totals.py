"""Outstanding warranty cost per project, kept current while expenditure items arrive.

Items are read as a stream of Parquet files. Re-delivered item rows are
dropped by a streaming de-duplication on the item id, kept in the state
store without a watermark, so a row that arrives late is still counted once
and never twice. Each item's lines are reduced inside the row to the amount
that counts before the de-duplication, so its state holds an id, a project
and an amount per item; a streaming aggregate keeps the per-project total. Every
micro-batch writes the changed project totals (update mode) with
``foreachBatch``: they replace the earlier rows of those projects in a
results table under the run folder, a batch at a time, so the table always
holds one current total per project.

The de-duplication state holds every item id seen, so it grows with the
table; unless the session names another provider, the job keeps it in the
RocksDB state store (on local disk, checkpointed to the run folder) rather
than on the JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY
from ledgerflow.operators.measures import item_cost_amount
from ledgerflow.session import new_run_folder
from ledgerflow.streaming.inputs import table_stream


def cost_total_stream(items: DataFrame, source: str, first_type: str) -> DataFrame:
    """Streaming per-project totals of a streaming item DataFrame."""
    amounts = items.select(
        "expenditure_item_id", "project_id", item_cost_amount(source, first_type).alias("_item_total")
    ).dropDuplicates(["expenditure_item_id"])
    return amounts.groupBy("project_id").agg(F.sum("_item_total").cast(MONEY).alias("total"))


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_cost_totals(spark: SparkSession, data_dir: str, source: str = "Warranty Cost",
                          first_type: str = "Warranty Charge", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file present (available-now trigger) and return the final totals.

    All files make one micro-batch, unless ``max_files_per_trigger`` limits it.
    """
    if not spark.conf.get(STATE_PROVIDER, None):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    folder = new_run_folder(spark, "streaming_cost_totals")
    results = os.path.join(folder, "totals")
    checkpoint = os.path.join(folder, "checkpoint")
    stream = table_stream(spark, data_dir, "expenditure_items", max_files_per_trigger)
    totals = cost_total_stream(stream, source, first_type)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch_path = os.path.join(results, f"batch={batch_id:012d}")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(batch_path)

    query = (
        totals.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_totals(spark, results)


def current_totals(spark: SparkSession, results: str) -> DataFrame:
    """The latest total per project over all written micro-batches."""
    written = spark.read.parquet(results)
    return written.groupBy("project_id").agg(F.max_by("total", "batch_id").cast(MONEY).alias("total"))
