"""The interface table stored by batch, so that an update writes only the batches it changes.

Rows lie under ``rows/version=<run>/batch=<digest>``. A small index names the
version in which each batch was last written; committing a new index is what
makes an update take effect. An update that fails leaves the old index, and
with it the whole earlier table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.staging import BATCH_KEY, INTERFACE_COLUMNS
from ledgerflow.sources.current import CurrentTables

INDEX = "batch_index"


def batch_digest() -> Column:
    """A name for a batch that is safe in paths; null and empty names differ."""
    return F.concat(F.lit("b-"), F.sha2(F.to_json(F.struct(*BATCH_KEY)), 256))


class BatchStore:
    """An interface table under ``folder``, on any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows_folder = f"{folder.rstrip('/')}/rows"
        self.current = CurrentTables(spark, folder)

    def is_empty(self) -> bool:
        return INDEX not in self.current.paths()

    def index(self) -> DataFrame:
        """The stored batches and the version in which each was last written: batch, version."""
        return self.current.table(INDEX)

    def read(self, batches: DataFrame | None = None) -> DataFrame:
        """All rows, or those of ``batches`` (transaction_source, batch_name); only their folders are read."""
        index = self.index()
        if batches is not None:
            index = index.join(batches.select(batch_digest().alias("batch")), "batch", "left_semi")
        rows = self.spark.read.parquet(self.rows_folder)
        return rows.join(index, ["version", "batch"], "left_semi").select(*INTERFACE_COLUMNS)

    def write(self, rows: DataFrame) -> str:
        """Store ``rows``, whole batches, in place of what those batches held; all others stay untouched.

        Returns the version written. A large batch is spread over several
        tasks, and small ones share one.
        """
        run = self.current.new_run("batch_store")
        version = f"v-{run.folder.rsplit('-', 1)[-1]}"
        path = f"{self.rows_folder}/version={version}"
        rows.withColumn("batch", batch_digest()).hint("rebalance", "batch").write.mode("errorifexists").partitionBy("batch").parquet(path)
        index = self.spark.read.parquet(path).select("batch").distinct().withColumn("version", F.lit(version))
        if not self.is_empty():
            index = self.index().join(index, "batch", "left_anti").select("batch", "version").unionByName(index)
        run.keep(index, INDEX)
        self.current.commit(run, INDEX)
        return version
