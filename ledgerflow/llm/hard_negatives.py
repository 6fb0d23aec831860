"""Hard negatives for contrastive training: rows of another label that score close to, but not as high as, a true match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbering import assign_positions
from ledgerflow.llm.common import stored
from ledgerflow.llm.vertical_scan import Best, Block, scan

BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 20_000  # what each task holds; more anchors take further passes over the blocks
BLOCKS = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("small", pa.bool_()), ("values", pa.binary())])
FOUND = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def usable_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """id, label and whole-numbered components (``steps`` to one) of the rows with a label and only finite components."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(steps))).cast("double")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones continued with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def columnar_blocks(vectors: DataFrame) -> DataFrame:
    """Vectors packed by dimension, up to ``BLOCK_ROWS`` in a row, stored and spread over all tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = _matrix(part.column("vector"))
                small = bool(np.abs(values).max() < 1 << 15)
                ids, labels = (part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "label"))
                packed = np.ascontiguousarray(values.T.astype(np.int16 if small else np.float64)).tobytes()
                yield pa.RecordBatch.from_pylist([{"ids": ids, "labels": labels, "small": small, "values": packed}], BLOCKS)

    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    packed = vectors.mapInArrow(pack, "ids binary, labels binary, small boolean, values binary")
    return stored(packed.repartition(tasks), "vector_blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        values = np.frombuffer(row["values"], np.int16 if row["small"] else np.float64)
        yield Block(ids, labels, values.reshape(-1, len(ids)).astype(np.float64))


def _best_rows(blocks: DataFrame, anchors: pa.Table, same_label: bool, size: int, window: tuple[int, int]) -> DataFrame:
    """Each task's best rows for each anchor: anchor_id, place, id, score.

    Rows of the anchor's own label compete in one list, place 0. Rows of other
    labels compete in a list for each of the anchor's ``positives``, numbered
    by place, if their score lies in the window of percentages of its score.
    """
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = _matrix(anchors.column("vector").combine_chunks())
    scores = None if same_label else anchors.column("scores").to_pylist()

    def lists(at: int) -> list[Best]:
        if same_label:
            return [Best(size)]
        return [Best(size, -(-window[0] * s // 100), window[1] * s // 100) for s in scores[at]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [lists(at) for at in range(len(ids))]
        for block in _blocks(batches):
            rows = {label: np.flatnonzero((block.labels == label) == same_label) for label in np.unique(labels)}
            for at, wanted in enumerate(best):
                own = rows[labels[at]]
                scan(block, vectors[at], own[block.ids[own] != ids[at]] if same_label else own, [b for b in wanted if b.low <= b.high])
        for at, wanted in enumerate(best):
            for place, b in enumerate(wanted):
                if len(b.ids):
                    keys = np.full(len(b.ids), ids[at]), np.full(len(b.ids), place, np.int32)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (*keys, b.ids, b.scores.astype(np.int64)))], schema=FOUND)

    return blocks.mapInArrow(search, "anchor_id long, place int, id long, score long")


def _ranked(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), steps: int = 256,
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has id, label and vector; ``is_anchor`` is a condition on id
    and label. Components become whole steps of 1 / ``steps`` and a score is
    their inner product, exact up to 2**53. An anchor's positives are its best
    other rows of the same label; the negatives of a positive are the best
    rows of other labels whose score is within ``window``, in percent of the
    positive's. Ties go to the smaller id.

    Rows with a null id or label, a null vector or a component that is null or
    not finite take no part. A repeated row counts once. Of several anchors
    with one id, that with the smallest label and vector counts. Other columns
    are ignored; without anchors or partners there are no rows.

    Every anchor meets every row: blocks of vectors stay where they are, and
    tasks are sent at most ``ANCHORS_AT_ONCE`` anchors at a time.
    """
    usable = usable_vectors(vectors, steps)
    blocks = columnar_blocks(usable)
    anchors = usable.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = stored(assign_positions(anchors, ["id"]), "anchors")
    out = None
    for first in range(0, anchors.count() or 1, ANCHORS_AT_ONCE):
        part = anchors.where(F.col("position").between(first + 1, first + ANCHORS_AT_ONCE))
        near = stored(_ranked(_best_rows(blocks, part.toArrow(), True, positives, window), positives), "positives")
        scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
        scored = part.join(scores, "id").select("id", "label", "vector", F.col("found.score").alias("scores"))
        hard = _ranked(_best_rows(blocks, scored.toArrow(), False, negatives, window), negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        done = stored(pairs.join(hard, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives")
        out = done if out is None else out.unionByName(done)
    return out
