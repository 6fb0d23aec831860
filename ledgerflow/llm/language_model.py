"""Score texts with a hierarchical Pitman-Yor language model of words in context.

A word's context is the word before it. Texts are cut into chunks of a million words. A chunk sends each
distinct pair of word and context once, to the task of the word's hash range;
the model is counted, sampled and asked there, and the answers go back to the
chunk. Nothing is stored before pairs of all chunks are merged. What a context has in all ranges together is added up in the task of the
context's own hash range and sent back after each sweep. So the words of the corpus are shared out over the tasks, and what is
sent grows with distinct words, not with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_fold, read_table, stored, stored_by
from ledgerflow.llm.pitman_yor import Totals, WordRange
from ledgerflow.llm.words import text_slices, word_hashes

CHUNK_WORDS = 1_000_000
RANGE_BYTES = 4 << 20  # text for each hash range of words: what a task holds stays the same however large the corpus is
RANGES_OF_PART = 16  # hash ranges of words for each one of contexts, if the corpus has many
SWEEPS, KEPT = 3, 2  # Gibbs sweeps, and how many of the last ones predictions are averaged over
END = np.uint64(0x5DEECE66D5DEECC0)  # stands for the end of a text
FOLDS, HELD_OUT = 7, 2

# A context goes by the first 48 bits of its word's hash: of a hundred million words, some twenty pairs share them.
CONTEXT = ~np.uint64(0xFFFF)

# The words of a chunk's texts travel among the ranges, as a range of their own below 0.
TEXTS = "chunk long, doc_id array<long>, held_out array<boolean>, size array<long>, words binary"
CHUNKS = f"range long, keys binary, contexts binary, counts binary, {TEXTS}"
MERGED = f"range long, keys binary, context binary, contexts binary, counts binary, chunks array<long>, places array<binary>, {TEXTS}"


def by_place(values: np.ndarray) -> bytes:
    """The values' size in bytes, then all their first bytes, all second ones and so on, compressed: that finds the zeros of high bytes."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(places).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def size_in_bytes(data: bytes) -> int:
    """How many bytes the values that ``by_place`` wrote take."""
    return int.from_bytes(data[:8], "little")


def from_places(data: bytes, kind: type) -> np.ndarray:
    """The values that ``by_place`` wrote."""
    places = pa.decompress(data[8:], size_in_bytes(data), codec="zstd", asbytes=True)
    return np.frombuffer(places, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def steps(ascending: np.ndarray) -> bytes:
    """Unsigned values, ascending at least in parts, as their differences, by place."""
    return by_place(np.diff(ascending, prepend=ascending.dtype.type(0)))


def from_steps(data: bytes, kind: type) -> np.ndarray:
    """The values that ``steps`` wrote."""
    return np.cumsum(from_places(data, kind), dtype=kind)


def _distinct(words: np.ndarray, contexts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The distinct pairs of word and context, sorted, and each pair's place among them."""
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    new = np.ones(len(order), bool)
    new[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    return (words[new], contexts[new]), at


def _cuts(ascending: np.ndarray, ranges: int) -> list[int]:
    """Where each of ``ranges`` equal ranges of 64-bit values starts, and the end."""
    edges = np.searchsorted(ascending, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    return [0, *edges.tolist(), len(ascending)]


def _chunks(ranges: int):
    """Cut texts into chunks: a row of keys and training counts for each hash range, and one with each text's words."""

    def flush(chunk: int, texts: list[tuple]) -> pa.RecordBatch:
        doc_id, held_out, size, tokens = (np.concatenate(x) for x in zip(*texts))
        before = np.concatenate([[END], tokens[:-1]]) & CONTEXT  # a text starts after an end
        (keys, contexts), words = _distinct(tokens, before)
        counts = np.bincount(words, np.repeat(~held_out, size), len(keys)).astype(np.uint32)
        cuts = _cuts(keys, ranges)
        rows = [
            {"chunk": chunk, "range": i, "keys": steps(keys[a:b]), "contexts": steps(contexts[a:b]), "counts": by_place(counts[a:b])}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
        ]
        rows.append({
            "chunk": chunk, "range": -1 - chunk, "doc_id": doc_id.tolist(), "held_out": held_out.tolist(), "size": size.tolist(),
            "words": by_place(words.astype(np.uint32))})
        ids = pa.array([[None if i == NO_ID else i for i in r.pop("doc_id")] if "doc_id" in r else None for r in rows], pa.list_(pa.int64()))
        table = pa.RecordBatch.from_pylist(rows, pa.schema([
            ("range", pa.int64()), ("keys", pa.binary()), ("contexts", pa.binary()), ("counts", pa.binary()), ("chunk", pa.int64()),
            ("held_out", pa.list_(pa.bool_())), ("size", pa.list_(pa.int64())), ("words", pa.binary())]))
        return pa.RecordBatch.from_arrays([*table.columns[:5], ids, *table.columns[5:]], names=[
            "range", "keys", "contexts", "counts", "chunk", "doc_id", "held_out", "size", "words"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, total = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = word_hashes(part.column("text"))
                tokens = np.insert(hashes, first[1:], END)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                held.append((ids, part.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(first) + 1, tokens))
                total += len(tokens)
                if total >= CHUNK_WORDS:
                    yield flush(chunk, held)
                    chunk, held, total = chunk + 1, [], 0
        if held:
            yield flush(chunk, held)

    return cut


NO_ID = -(1 << 63)  # marks a null doc_id inside a chunk


def _merge_range(table: pa.Table) -> pa.Table:
    """All chunks' keys of one range as one list with summed counts, and each chunk's places in it; a chunk's texts as they are."""
    kinds = pa.schema([
        *((x, pa.binary()) for x in ("keys", "context", "contexts", "counts")), ("chunks", pa.list_(pa.int64())), ("places", pa.list_(pa.binary()))])
    texts = table.select(["chunk", "doc_id", "held_out", "size", "words"])
    if table.column("range")[0].as_py() < 0:
        own = [pa.nulls(len(table), kind) for kind in kinds.types]
        return pa.table([table.column("range"), *own, *texts.columns], names=["range", *kinds.names, *texts.column_names])
    chunks, keys = table.column("chunk").to_pylist(), [from_steps(x, np.uint64) for x in table.column("keys").to_pylist()]
    counts = np.concatenate([from_places(x, np.uint32) for x in table.column("counts").to_pylist()])
    before = np.concatenate([from_steps(x, np.uint64) for x in table.column("contexts").to_pylist()])
    (merged, before), at = _distinct(np.concatenate(keys), before)
    contexts, context = np.unique(before, return_inverse=True)
    size = np.cumsum([0, *map(len, keys)])
    own = [
        steps(merged), by_place(context.astype(np.uint32)), steps(contexts), by_place(np.bincount(at, counts, len(merged)).astype(np.int64)),
        chunks, [steps(at[a:b].astype(np.uint32)) for a, b in zip(size, size[1:])]]
    return pa.table(
        [table.column("range")[:1], *(pa.array([x], kind) for x, kind in zip(own, kinds.types)), *(pa.nulls(1, c.type) for c in texts.columns)],
        names=["range", *kinds.names, *texts.column_names])


def _words(row: dict) -> WordRange:
    return WordRange(from_steps(row["keys"], np.uint64), from_places(row["context"], np.uint32), from_places(row["counts"], np.int64),
                     size_in_bytes(row["contexts"]) // 8)


def _seated(row: dict) -> tuple[np.ndarray | None, list[np.ndarray]]:
    """The corpus's customers for each context of a range, and its tables after each sweep so far."""
    found: dict[int, list[dict]] = {}
    for x in sorted(row.get("totals") or [], key=lambda x: (x["sweep"], x["part"])):
        found.setdefault(x["sweep"], []).append(x)
    join = lambda sweep, name: np.concatenate([from_places(x[name], np.int64) for x in found[sweep]])
    return (join(0, "customers") if found else None), [join(i, "tables") for i in sorted(found)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


SUMS = "part int, range long, contexts binary, customers binary, tables binary, sums array<double>"
TOTALS = "part int, range long, sweep int, customers binary, tables binary, sums array<double>"


def _sweep(word_ranges: DataFrame, history: list[Totals], parts: int) -> tuple[Totals, DataFrame]:
    """The totals after the sweeps of ``history``, and those of each range's contexts.

    Spark adds up both; one row of sums, a part of its own below 0, comes to the driver.
    """
    sweep = len(history)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, contexts = _words(row), from_steps(row["contexts"], np.uint64)
            tables, parent, _ = words.sample(history, *_seated(row))
            customers, seated = (words.by_context(x).astype(np.int64) for x in (words.customers, tables))
            cuts = _cuts(contexts, parts)
            out = [
                {"part": i, "range": row["range"], "contexts": steps(contexts[a:b]), "customers": None if sweep else by_place(customers[a:b]),
                 "tables": by_place(seated[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pylist([*out, {"part": -1, "range": row["range"], "sums": words.sums(tables, parent)}], pa.schema([
                ("part", pa.int32()), ("range", pa.int64()), ("contexts", pa.binary()), ("customers", pa.binary()),
                ("tables", pa.binary()), ("sums", pa.list_(pa.float64()))]))

    def add_up(table: pa.Table) -> pa.Table:
        def result(rows: pa.Table, customers: pa.Array, tables: pa.Array, sums: pa.Array) -> pa.Table:
            return pa.table({
                "part": rows.column("part"), "range": rows.column("range"), "sweep": pa.array([sweep] * len(rows), pa.int32()),
                "customers": customers, "tables": tables, "sums": sums})

        if table.column("part")[0].as_py() < 0:
            by_range = table.sort_by("range").column("sums").to_pylist()  # in one order, so that reruns agree
            total = pa.array([np.sum(by_range, axis=0).tolist()], pa.list_(pa.float64()))
            return result(table.slice(0, 1), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), total)
        contexts = [from_steps(x, np.uint64) for x in table.column("contexts").to_pylist()]
        size = np.cumsum([0, *map(len, contexts)])
        _, at = np.unique(np.concatenate(contexts), return_inverse=True)

        def summed(name: str) -> pa.Array:
            if table.column(name).null_count:
                return pa.nulls(len(contexts), pa.binary())
            total = np.bincount(at, np.concatenate([from_places(x, np.int64) for x in table.column(name).to_pylist()])).astype(np.int64)
            return pa.array([by_place(total[at[a:b]]) for a, b in zip(size, size[1:])], pa.binary())

        return result(table, summed("customers"), summed("tables"), pa.nulls(len(table), pa.list_(pa.float64())))

    found = stored(word_ranges.mapInArrow(sums, SUMS).groupBy("part").applyInArrow(add_up, TOTALS), "contexts")
    total = found.where("part < 0").select("sums").first()
    customers, tables, parent_tables, types, ones, twos, parent_ones, parent_twos = total.sums if total else [0.0] * 8
    discount = lambda one, two: min(0.95, max(0.05, one / max(1.0, one + 2 * two)))  # from how many occur once and twice
    now = Totals(customers, tables, parent_tables, types, discount(ones, twos),
                 history[-1].parent_discount if len(history) > 1 else discount(parent_ones, parent_twos))
    return now, found.where("part >= 0").drop("sums")


def range_counts(documents: DataFrame) -> tuple[int, int]:
    """How many hash ranges share the words of the texts, and how many their contexts: by size, at least one for each shuffle partition."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(partitions, -(-size // RANGE_BYTES))
    return ranges, max(partitions, ranges // RANGES_OF_PART)


def score_texts(documents: DataFrame, held_out: Column, sweeps: int = SWEEPS) -> DataFrame:
    """Per text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    Tokens are a text's words, with A-Z in lower case, and one end. A null text
    counts as empty. The model learns from the texts for which ``held_out`` is
    false. ``n_known`` counts tokens seen there, ``train_tokens`` all tokens
    there. ``base_score`` is that of single words with one added to each count,
    ``score`` that of the Pitman-Yor model; both treat all unknown words as one
    type. Without training texts all scores are 0. Repeated rows are scored alike.
    """
    ranges, parts = range_counts(documents)
    texts = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    merged = stored_by(texts.mapInArrow(_chunks(ranges), CHUNKS).groupBy("range").applyInArrow(_merge_range, MERGED), "word_ranges", "range", ranges)
    words = merged.where("range >= 0")

    history: list[Totals] = []
    pairs = seated = words.select("range", "keys", "context", "contexts", "counts")
    totals = None
    for _ in range(sweeps + 1):
        now, found = _sweep(seated, history, parts)
        history.append(now)
        totals = totals.unionByName(found) if totals else found
        by_range = totals.groupBy("range").agg(F.collect_list(F.struct("sweep", "part", "customers", "tables")).alias("totals"))
        seated = pairs.join(by_range, "range")
    types, tokens = history[0].types, history[0].customers

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = _words(row)
            chance = words.sample(history, *_seated(row), min(KEPT, sweeps))[2]
            score = np.log10(np.maximum(chance, 1e-300)).astype(np.float32)
            count = words.count[words.word_of_key].astype(np.uint32)
            for chunk, places in zip(row["chunks"], row["places"]):
                at = from_steps(places, np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "chunk": [chunk], "range": [row["range"]],
                    "keys": [by_place(score[at])], "counts": [by_place(count[at])]})

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        text = next(r for r in rows if r["words"] is not None)
        answers = sorted((r for r in rows if r["words"] is None), key=lambda r: r["range"])
        score = np.concatenate([from_places(r["keys"], np.float32) for r in answers])
        count = np.concatenate([from_places(r["counts"], np.uint32) for r in answers])
        words, size = from_places(text["words"], np.uint32), np.array(text["size"])
        first = np.cumsum(size) - size
        add = lambda values: np.add.reduceat(values[words], first)
        base = np.log10((count + 1.0) / (tokens + types + 1))
        return pa.table({
            "doc_id": pa.array(text["doc_id"], pa.int64()), "held_out": text["held_out"], "n_tokens": size,
            "n_known": add((count > 0).astype(np.int64)), "train_tokens": np.full(len(size), int(tokens)),
            "base_score": add(base), "score": add(score.astype(np.float64)) if tokens else np.zeros(len(size)),
        })

    asked = words.select(*pairs.columns, "chunks", "places").join(by_range, "range")
    answers = asked.mapInArrow(answer, "chunk long, range long, keys binary, counts binary")
    texts = merged.where("range < 0").select("chunk", "doc_id", "held_out", "size", "words")
    return answers.unionByName(texts, allowMissingColumns=True).groupBy("chunk").applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of a data folder; one fold of seven is held out."""
    return score_texts(read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), FOLDS, HELD_OUT))
