"""Exact copies: every run of a given number of words that an earlier document also has.

Each run belongs to the seed in it with the smallest hash, a shorter run of
words. First the seeds that several documents have are found; they are few.
Then only the runs around them are hashed and compared, all of them, so that
no copy is hidden by documents that hold parts of it. Before anything is sent,
copies inside a slice of texts are reduced to the first one, so a run in very
many documents sends a row for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.llm.compact_windows import compact_windows
from ledgerflow.llm.words import shingle_hashes, text_slices, word_hashes

SEED = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("end", "<u4")])
RUN = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<u4")])
COPY = np.dtype([("doc", "<i8"), ("source", "<i8"), ("start", "<u4"), ("end", "<u4"), ("shift", "<i4")])


def pack(rows: np.ndarray) -> bytes:
    """All first bytes of the rows, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(-1, rows.itemsize).T.tobytes()


def unpack(parts: list[bytes | None], kind: np.dtype) -> np.ndarray:
    """The rows of several ``pack`` results."""
    rows = [np.frombuffer(x, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel() for x in parts if x]
    return np.concatenate(rows) if rows else np.empty(0, kind)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal ranges each 64-bit key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _dealt(rows: np.ndarray, to: np.ndarray, known: np.ndarray, turn: int, ranges: int) -> pa.RecordBatch:
    """A row for each range that ``rows`` go to, and one with what is known already, for any range."""
    order = np.argsort(to, kind="stable")
    rows, to = rows[order], to[order]
    cuts = np.flatnonzero(np.diff(to, prepend=-1)).tolist()
    sent = [pack(rows[a:b]) for a, b in zip(cuts, [*cuts[1:], len(rows)])]
    return pa.RecordBatch.from_arrays(
        [pa.array([*to[cuts].tolist(), turn % ranges], pa.int32()), pa.array([*sent, None], pa.binary()),
         pa.array([None] * len(sent) + [pack(known)], pa.binary())], names=["range", "sent", "known"])


def _first_of_key(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: where each key starts, and for each row the index of its key's first one."""
    first = np.flatnonzero(np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]])[: len(rows)])
    return first, np.repeat(first, np.diff([*first, len(rows)]))


def _shared(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds sorted by key and document, and whether several documents have each."""
    seeds = seeds[np.lexsort((seeds["doc"], seeds["key"]))]
    first, _ = _first_of_key(seeds)
    size = np.diff([*first, len(seeds)])
    return seeds, np.repeat(seeds["doc"][first] != seeds["doc"][first + size - 1], size)


def _copies(runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of each distinct run (as indexes), and the others' places joined where they continue each other."""
    order = np.lexsort((runs["start"], runs["doc"], runs["key"]))
    first, source = _first_of_key(runs[order])
    own, other = runs[order], runs[order][source]
    copied = own["doc"] != other["doc"]
    own, other = own[copied], other[copied]
    shift = other["start"].astype(np.int64) - own["start"]
    by_place = np.lexsort((own["start"], shift, other["doc"], own["doc"]))
    own, other, shift = own[by_place], other[by_place], shift[by_place]
    new = np.ones(len(own), bool)
    new[1:] = ((own["doc"][1:] != own["doc"][:-1]) | (other["doc"][1:] != other["doc"][:-1]) | (shift[1:] != shift[:-1])
               | (own["start"][1:] != own["start"][:-1] + 1))
    last = np.concatenate([new[1:], [True]])[: len(own)]
    out = np.empty(int(new.sum()), COPY)
    out["doc"], out["source"], out["shift"] = own["doc"][new], other["doc"][new], shift[new]
    out["start"], out["end"] = own["start"][new], own["start"][last] + width
    return order[first], out


def copied_runs(texts: DataFrame, words: int, ranges: int) -> DataFrame:
    """Places where a text has ``words`` words or more in a row as an earlier document has them.

    ``texts`` has unique non-null doc_ids and non-null texts. Returns doc_id,
    source_id, start and end (counted in words) and shift, from there to the
    place in the source. Each run names the first document that has it; a
    longer copy can come in several overlapping places.
    """
    size = words // 2 + 2
    places = words - size + 1  # seeds in a run

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_hashes(*word_hashes(part.column("text")), size)
                w = compact_windows(hashes, first, part.column("doc_id").to_numpy(), places, functions=1)
                found = np.empty(len(w), SEED)
                found["key"], found["doc"] = w["key"], w["doc"]
                found["start"] = w["place"] - np.minimum(w["left"], places - 1)
                found["end"] = w["place"] + np.minimum(w["right"], places - 1) + 2 - places
                found, shared = _shared(found)
                known = found[shared]
                witness = known[_first_of_key(known)[0]]
                witness["end"] = witness["start"]  # tells the others that the seed is shared
                sent = np.concatenate([found[~shared], witness])
                turn += 1
                yield _dealt(sent, range_of(sent["key"], ranges), known, turn, ranges)

    def shared_seeds(table: pa.Table) -> pa.Table:
        found, shared = _shared(unpack(table.column("sent").to_pylist(), SEED))
        found = np.concatenate([found[shared & (found["end"] > found["start"])], unpack(table.column("known").to_pylist(), SEED)])
        return pa.table({
            "doc_id": found["doc"], "range": pa.array(range_of(found["key"], ranges), pa.int32()),
            "start": found["start"].astype(np.int32), "end": found["end"].astype(np.int32)})

    dealt = "range int, sent binary, known binary"
    places_of = texts.mapInArrow(seeds, dealt).groupBy("range").applyInArrow(shared_seeds, "doc_id long, range int, start int, end int")
    # stored, so that Spark knows its size when it plans the join with the texts
    wanted = stored(places_of.groupBy("doc_id").agg(F.collect_list(F.struct("range", "start", "end")).alias("spans")), "seeds")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_hashes(*word_hashes(part.column("text")), words)
                spans = part.column("spans")
                to, start, end = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
                owner = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
                count = end - start
                start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                owner, to = np.repeat(owner, count), np.repeat(to, count)
                found = np.empty(len(start), RUN)
                found["key"], found["doc"], found["start"] = hashes[first[owner] + start], part.column("doc_id").to_numpy()[owner], start
                kept, known = _copies(found, words)
                kept.sort()  # by place, which compresses better
                turn += 1
                yield _dealt(found[kept], to[kept], known, turn, ranges)

    def copies(table: pa.Table) -> pa.Table:
        _, found = _copies(unpack(table.column("sent").to_pylist(), RUN), words)
        found = np.concatenate([found, unpack(table.column("known").to_pylist(), COPY)])
        return pa.table({
            "doc_id": found["doc"], "source_id": found["source"], "start": found["start"].astype(np.int32),
            "end": found["end"].astype(np.int32), "shift": found["shift"]})

    return texts.join(wanted, "doc_id").select("doc_id", "text", "spans").mapInArrow(runs, dealt).groupBy("range").applyInArrow(
        copies, "doc_id long, source_id long, start int, end int, shift int")
