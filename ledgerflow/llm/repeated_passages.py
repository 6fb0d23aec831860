"""Substring dedup: near-equal passages of different documents, found by compact windows.

Elements are word shingles. Windows of two documents with the same key hold
subsequences that share a minimum hash. Each window is joined to the first
earlier one that shares enough with it; where the joined intervals of enough hash functions overlap,
the passages are compared shingle by shingle. Exact copies do not depend on
that choice: every run of words that an earlier document has is found apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored
from ledgerflow.llm.compact_windows import WINDOW, compact_windows
from ledgerflow.llm.copied_runs import copied_runs, pack, unpack
from ledgerflow.llm.words import shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
AGREEING = 2  # hash functions, of 8, whose windows must overlap
COPIED = 8  # stands for a hash function where an exact copy is known
SLICE_BYTES = 1 << 20
ROUND = 64  # passages are fetched in multiples of so many shingles, so that copies ask for the same ones
GAP = 3 * SHINGLE_WORDS  # unshared shingles in a row that end a passage

LINK = "doc_id long, source_id long, number int, start int, end int, shift int"
SPANS = "doc_id long, source_id long, start int, end int, source_start int, source_end int"


def _windows(documents: DataFrame, width: int, ranges: int) -> DataFrame:
    """All compact windows, packed by ranges of their keys: a row for each slice of texts and range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                hashes, first = shingle_hashes(*word_hashes(part.column("text")), SHINGLE_WORDS)
                found = compact_windows(hashes, first, part.column("doc_id").to_numpy(), width)
                found = found[np.argsort(found["key"])]
                cuts = [0, *np.searchsorted(found["key"], limits).tolist(), len(found)]
                rows = [(i, pack(found[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_pydict({"range": pa.array([r[0] for r in rows], pa.int32()), "windows": [r[1] for r in rows]})

    return documents.mapInArrow(cut, "range int, windows binary")


def _partners(windows: np.ndarray, width: int) -> list[int]:
    """For each window, sorted by key and document, the first one with its key in an earlier document that shares ``width`` elements; -1 for none.

    A window that reaches no further to either side than an earlier one is
    never needed as a partner, so few stay to be looked through.
    """
    out, reach, key = [], [], None
    parts = (windows[at : at + 20_000] for at in range(0, len(windows), 20_000))  # as Python numbers they take much memory
    rows = chain.from_iterable(
        zip(w["key"].tolist(), w["doc"].tolist(), np.minimum(w["left"], width).tolist(), np.minimum(w["right"], width).tolist())
        for w in parts)
    for i, (now, doc, left, right) in enumerate(rows):
        if now != key:
            key, reach = now, []
        partner, needed = -1, True
        for j, other, other_left, other_right in reach:
            if other != doc and min(left, other_left) + min(right, other_right) + 1 >= width:
                partner = j
                break
        for _, _, other_left, other_right in reach:
            if other_left >= left and other_right >= right:
                needed = False
                break
        if needed:
            reach.append((i, doc, left, right))
        out.append(partner)
    return out


def _links(width: int):
    """Join each window to one of an earlier document with the same key."""

    def join(table: pa.Table) -> pa.Table:
        w = unpack(table.column("windows").to_pylist(), WINDOW)
        w = w[np.argsort(w["key"])]
        same = w["key"][1:] == w["key"][:-1]
        w = w[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        w = w[np.lexsort((w["place"], w["doc"], w["key"]))]
        first = np.array(_partners(w, width), int)
        w, first = w[first >= 0], w[first[first >= 0]]
        start = w["place"].astype(np.int64) - np.minimum(w["left"], first["left"])
        end = w["place"].astype(np.int64) + np.minimum(w["right"], first["right"]) + 1
        shift = first["place"].astype(np.int64) - w["place"]
        columns = w["doc"], first["doc"], w["key"] & np.uint64(7), start, end, shift
        kinds = (pa.int64(), pa.int64(), *[pa.int32()] * 4)
        return pa.table([pa.array(c.astype(np.int64)).cast(k) for c, k in zip(columns, kinds)],
                        names=["doc_id", "source_id", "number", "start", "end", "shift"])

    return join


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches joined and cut anew so that no document is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        if len(ids) and held and ids[-1] != held[0].column("doc_id")[0].as_py():
            cut = int(np.searchsorted(ids, ids[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif len(ids):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def overlaps(width: int, agreeing: int):
    """Join the intervals of all hash functions: where those of ``agreeing`` ones overlap for ``width`` elements, or a copy is known."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_documents(batches):
            doc, source, number, start, end, shift = (table.column(i).to_numpy().astype(np.int64) for i in range(6))
            pair = np.cumsum(np.concatenate([[0], (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])])) << 32
            start, end = start + pair, end + pair
            opened, closed, votes = [], [], []
            for n in np.unique(number):
                s, e = start[number == n], np.maximum.accumulate(end[number == n])
                new = np.concatenate([[True], s[1:] > e[:-1]])
                opened.append(s[new])
                closed.append(e[np.concatenate([new[1:], [True]])])
                votes.append(np.full(len(closed[-1]), agreeing if n == COPIED else 1))
            votes = np.concatenate(votes)
            events, change = np.concatenate([*opened, *closed]), np.concatenate([votes, -votes])
            order = np.lexsort((change, events))
            events, change = events[order], change[order]
            depth = np.cumsum(change)
            enough, before = depth >= agreeing, depth - change >= agreeing
            a, b = events[enough & ~before], events[before & ~enough]
            a, b = a[b - a >= width], b[b - a >= width]
            # each place in the source that links of a span point to is looked at, over the whole span
            low, high = np.searchsorted(b, start, side="right"), np.searchsorted(a, end, side="left")
            count = np.maximum(high - low, 0)
            link = np.repeat(np.arange(len(start)), count)
            span = np.arange(len(link)) - np.repeat(np.cumsum(count) - count - low, count)
            order = np.lexsort((shift[link], span))
            link, span = link[order], span[order]
            moves = shift[link]
            new = np.ones(len(link), bool)
            new[1:] = (span[1:] != span[:-1]) | (moves[1:] - moves[:-1] > ROUND)
            at, least, most = link[new], moves[new], moves[np.concatenate([new[1:], [True]])[: len(new)]]
            low, high = a[span[new]] - pair[at], b[span[new]] - pair[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x).cast(k) for x, k in zip((doc[at], source[at], low, high, low + least, high + most), (pa.int64(),) * 2 + (pa.int32(),) * 4)],
                names=["doc_id", "source_id", "start", "end", "source_start", "source_end"])

    return sweep


def shared_passages(own: np.ndarray, other: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, float]]:
    """Runs of ``own`` of at least ``width`` shingles most of which ``other`` has: (start, end, shared part)."""
    hits = np.flatnonzero(np.isin(own, other))
    found, runs = [], np.split(hits, np.flatnonzero(np.diff(hits) > GAP) + 1)
    while runs:
        run = runs.pop()
        size = int(run[-1] - run[0]) + 1 if len(run) else 0
        if size >= width and len(run) >= similarity * size:
            found.append((int(run[0]), int(run[-1]) + 1, len(run) / size))
        elif size >= width:  # too many differences: look on both sides of the longest one
            cut = int(np.diff(run).argmax()) + 1
            runs += [run[:cut], run[cut:]]
    return sorted(found)


def find_repeated_passages(documents: DataFrame, min_words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that nearly equal one of another document.

    Returns doc_id, source_id (a document with a smaller id that has the
    passage), first_word and n_words (the passage's place, counted in words of
    doc_id) and shared, the part of its word shingles found there, at least
    ``similarity``. A document without repeated passages has no row. Of a
    passage in many documents, each names one earlier document, not all. Rows
    with a null doc_id and empty or null texts are passed over; doc_ids must be
    unique, and other columns are ignored. An exact copy is never missed. A
    passage of 50 words of which 0.8 is shared was missed once in 3000 trials;
    it is missed more often if several earlier documents hold parts of it.
    """
    width = min_words - SHINGLE_WORDS + 1
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    # the partition count is set with the size of the data; a task takes several ranges, one after the other
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # each is stored, so that what was shuffled for one is deleted before the next takes its disk
    copies = stored(copied_runs(texts, min_words, ranges), "copies").withColumns({"number": F.lit(COPIED), "end": F.col("end") - (SHINGLE_WORDS - 1)})
    links = stored(_windows(texts, width, ranges).groupBy("range").applyInArrow(_links(width), LINK), "links")
    ordered = links.unionByName(copies).repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "start")
    spans = ordered.mapInArrow(overlaps(width, AGREEING), SPANS)
    down = lambda c, slack: F.greatest(F.lit(0), F.floor((F.col(c) - slack) / ROUND) * ROUND).cast("int")
    up = lambda c, slack: (F.ceil((F.col(c) + slack) / ROUND) * ROUND).cast("int")
    candidates = stored(spans.select(
        "doc_id", "source_id", down("start", 0).alias("start"), up("end", 0).alias("end"),
        down("source_start", ROUND).alias("source_start"), up("source_end", ROUND).alias("source_end")).distinct(), "candidates")

    # whether a passage is compared as a copy, as a source or as both: only those are sent to either side
    own = candidates.select("doc_id", "start", "end", F.lit(True).alias("copy"), F.lit(False).alias("source"))
    other = candidates.select(
        F.col("source_id").alias("doc_id"), F.col("source_start").alias("start"), F.col("source_end").alias("end"),
        F.lit(False).alias("copy"), F.lit(True).alias("source"))
    passages = own.unionByName(other).groupBy("doc_id", "start", "end").agg(F.max("copy").alias("copy"), F.max("source").alias("source"))
    # stored, so that Spark knows its size when it plans the join with the texts
    wanted = stored(passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "copy", "source")).alias("spans")), "wanted")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_hashes(*word_hashes(part.column("text")), SHINGLE_WORDS)
                short = hashes.astype(np.uint32)  # enough to compare two passages
                rows = [
                    (doc, s["start"], s["end"], s["copy"], s["source"], short[a:b][s["start"] : s["end"]].tobytes())
                    for doc, spans, a, b in zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist(), first, first[1:])
                    for s in spans
                ]
                for at in range(0, len(rows), 1000):
                    doc, start, end, copy, source, found = zip(*rows[at : at + 1000])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc, "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()), "copy": copy, "source": source,
                        "shingles": found})

    fetched = stored(texts.join(wanted, "doc_id").mapInArrow(
        fetch, "doc_id long, start int, end int, copy boolean, source boolean, shingles binary"), "passages")
    copy = fetched.where("copy").drop("copy", "source")
    source = fetched.where("source").select(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start"), F.col("end").alias("source_end"),
        F.col("shingles").alias("source_shingles"))
    pairs = candidates.join(copy, ["doc_id", "start", "end"]).join(source, ["source_id", "source_start", "source_end"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, other, start + a, b - a + SHINGLE_WORDS - 1, share)
                for doc, other, start, x, y in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source_id", "start", "shingles", "source_shingles")))
                for a, b, share in shared_passages(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), width, similarity)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()))],
                    names=["doc_id", "source_id", "first_word", "n_words", "shared"])

    compared = pairs.select("doc_id", "source_id", "start", "shingles", "source_shingles")
    return compared.mapInArrow(verify, "doc_id long, source_id long, first_word int, n_words int, shared double").distinct()


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of a data folder's documents."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))
