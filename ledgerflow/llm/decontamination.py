"""Benchmark decontamination: find test items that occur in documents, up to a few edits.

An item of m characters may differ in at most k = m * ``error_rate`` edits.
Cut into k + 1 pieces, at least one piece then occurs unchanged, so exact
piece hits (one Aho-Corasick scan of each text) find every candidate place,
and Myers' bit-parallel edit distance decides. Short items are everyday phrases
once edited, so they must occur unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import ROW_KEY, read_table, stored, with_row_key
from ledgerflow.llm.words import text_slices

ERROR_RATE = 0.08  # edits allowed per character of an item
MIN_CHARS = 30  # a shorter item must occur exactly
BLOCK_CHARS = 500_000  # items searched in one scan; more items take more scans


def normalised(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, error_rate: float) -> Iterator[tuple[int, str]]:
    """The item in error budget + 1 pieces of near equal length, with their offsets."""
    parts = int(len(item) * error_rate) + 1
    cuts = [len(item) * i // parts for i in range(parts + 1)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def best_distance(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text`` (Myers' bit-parallel search)."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(item):
        masks[ch] = masks.get(ch, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score
    for ch in text:
        equal = masks.get(ch, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(horizontal | plus) & full, plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best


class ItemIndex:
    """Piece automaton of one block of items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int = MIN_CHARS):
        # A short item goes by with the spaces around it.
        self.items = [
            (key, text, int(len(text) * error_rate)) if len(text) >= min_chars else (key, f" {text} ", 0) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, error_rate if budget else 0):
                places.setdefault(piece, []).append((n, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """(item id, edit distance) of each item that the normalised ``text`` contains."""
        text = f" {text} "
        starts: dict[int, set[int]] = {}
        for end, found in self.automaton.iter(text):
            for n, reach in found:
                starts.setdefault(n, set()).add(end + 1 - reach)
        for n, at in starts.items():
            key, item, budget = self.items[n]
            if item in text:
                yield key, 0
            if item in text or not budget:
                continue
            best, done = budget + 1, -1
            for start in sorted(at):
                end = start + len(item) + budget
                if end > done + budget:  # else the window before has covered this place
                    best = min(best, best_distance(item, text[max(0, start - budget) : end + budget]))
                    done = end
            if best <= budget:
                yield key, best


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Distinct normalised items in blocks of bounded size, streamed through the driver one partition at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        text = normalised(row.text)
        if text:
            if block and size + len(text) > block_chars:
                yield block
                block, size = [], 0
            block.append((row.item_id, text))
            size += len(text)
    if block:
        yield block


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and test item it contains: doc_id, item_id, n_edits (the fewest).

    ``documents`` has doc_id and text, ``items`` item_id and text; other
    columns are ignored. Case and white space do not count. Null and empty
    texts match nothing; items under ``min_chars`` characters must occur
    unchanged, as whole words. Without documents or items there are no rows.
    Repeated documents or items each give their own rows. The items are held
    in blocks of at most ``block_chars`` characters. Each block is searched in
    all documents, and its result stored, before the next one is read.
    """
    schema = "doc_id long, item_id long, n_edits int"
    arrow = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_edits", pa.int32())])

    def scan(block: list[tuple[int, str]]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, error_rate, min_chars)
            for batch in batches:
                for part in text_slices(batch):
                    found = [
                        (doc, item, edits)
                        for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        for item, edits in index.matches(normalised(text))
                    ]
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)

    found = [stored(scan(block), "leaks") for block in _blocks(items, block_chars)]
    # Spark knows the size of stored tables, but not that of an empty one made here, so the latter stands alone.
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item. A doc_id may be null or repeated.

    The few rows with leaks are sent to the documents, whose texts stay in place.
    """
    rows = with_row_key(documents)
    leaks = find_leaks(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(leaks, ROW_KEY, "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a data folder."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
