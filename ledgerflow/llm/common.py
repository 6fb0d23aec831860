"""Reading text tables and keeping intermediate tables in the shared run folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_folder
from ledgerflow.sinks import write_table

ROW_KEY = "_row_key"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """From now on, have rows travel to Python in batches of about ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark's batches have 10,000 rows, however long their texts are, and an
    executor keeps the memory of its largest ones. The setting stays, as a
    table that is returned unread sends its rows later.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as soon as it ends, not when the driver next collects its garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh run folder of the shared checkpoint folder and return it read back.

    The stored table cuts the lineage: later steps read it instead of
    computing it again, also after an executor is lost. What was shuffled
    for it is deleted at once.
    """
    with shuffles_freed(df.sparkSession):
        return write_table(df, new_run_folder(df.sparkSession, name), name)


def stored_by(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """``df`` stored in buckets of ``key``: joins on it with as many shuffle partitions leave its rows in place."""
    folder = new_run_folder(df.sparkSession, name)
    table = f"{name}_{uuid.uuid4().hex}"
    with shuffles_freed(df.sparkSession):
        df.write.bucketBy(buckets, key).option("path", f"{folder}/{name}").saveAsTable(table)
    found = df.sparkSession.table(table)
    df.sparkSession.sql(f"DROP TABLE {table}")  # only its name; the files have a path of their own and stay
    return found


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` stored with a number of its own for each row, the same at every read."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "rows")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds, by the CRC-32 of its key as text; a null key does not."""
    return F.coalesce(F.crc32(key.cast("string")) % F.lit(folds) == F.lit(fold), F.lit(False))
