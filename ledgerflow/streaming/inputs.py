"""Input tables read as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.schemas import TABLE_SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of a data folder as a stream, on any file system Spark reads.

    A table may be a folder of files or one file. All files present make one
    micro-batch, unless ``max_files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(data_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = data_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    if not files.exists(path_of(path)):
        path = f"{folder}/{name}"
    if files.exists(path_of(path)) and files.getFileStatus(path_of(path)).isFile():  # streams watch folders
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(folder)
    return reader.parquet(path)
