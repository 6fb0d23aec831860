"""Writing job outputs: snapshots, quarantine tables and text files.

Every run writes into a folder of its own under the shared checkpoint folder
(see ``session.new_run_folder``) and never over an input. A written table is
read back before it is returned, so later steps start from stored data
instead of recomputing the lineage, and a lost executor costs only the tasks
of the step it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``<folder>/<name>`` and return it read back."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, folder: str, name: str, order: list[str] | None = None) -> str:
    """Write a one-column text DataFrame as text files, in ``order`` across part files.

    With ``order`` the rows are range partitioned and sorted on it, so part
    files taken in name order give the lines in order. Returns the folder.
    """
    path = os.path.join(folder, name)
    text_col = [c for c in lines.columns if c not in (order or [])]
    if order:
        lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    lines.select(*text_col).write.mode("errorifexists").text(path)
    return path


def write_document(spark, head: str, body: DataFrame, tail: str, folder: str, name: str,
                   compression: str = "none") -> str:
    """Write one text document as three folders whose part files, taken in path order, concatenate to it.

    ``<name>/0-head`` holds ``head``, ``<name>/1-body`` the one-column ``body``
    lines as they are partitioned (no shuffle or sort), ``<name>/2-tail``
    holds ``tail``. With ``compression`` "gzip" the files together are one gzip
    file of the document. Returns the document folder.
    """
    path = os.path.join(folder, name)
    frame = lambda text: spark.createDataFrame([(text,)], "value string").coalesce(1)
    for part, lines in (("0-head", frame(head)), ("1-body", body), ("2-tail", frame(tail))):
        lines.write.mode("errorifexists").text(os.path.join(path, part), compression=compression)
    return path


class RunStore:
    """The folder of one run, where it keeps the tables its later steps start from.

    ``keep`` writes a table and returns it read back. Plans call it at their
    stage boundaries (project-grain measures, the staged snapshot, the
    transferred snapshot), so each stage is computed once, later stages plan
    against stored data instead of the whole lineage, and a lost executor
    costs only the tasks of the current stage.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.folder, name)


class InMemoryPlan:
    """A store that keeps nothing: each stage stays part of one lazy plan.

    For composing plans without a run folder, e.g. inside a larger plan or to
    inspect ``explain()``; the caller decides where the result is written.
    """

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return df
