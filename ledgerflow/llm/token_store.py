"""Token output: encode documents with a public tokenizer into packed blocks of ids, and read them back.

A token store is a Parquet table, so it lies on any file system Spark writes
to, is committed as a whole, and survives lost executors. It has one row for
each document: ``shard`` and ``shard_start`` (the shard's ids before the
document), ``n_tokens``, ``ids`` (see ``packed_integers``) and ``block_starts``,
the index that lets a reader jump to any block of ids. Shards hold ascending
ranges of doc_id.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import read_table, stored
from ledgerflow.llm.packed_integers import pack_lists, unpack_lists
from ledgerflow.llm.words import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
CACHED_WORDS = 600_000
_OTHER_SPACE = re.compile(r"[^\S \n]")
STORE = "doc_id long, shard int, shard_start long, n_tokens long, ids binary, block_starts array<int>"


class TextEncoder:
    """Ids of whole texts, as the tokenizer's own ``encode`` gives them.

    A byte-level tokenizer splits a text before it encodes the pieces, and one
    space or line feed before a word always starts a new piece. Texts whose
    only white space is of that kind are therefore cut there, and the ids of
    each distinct word are computed once and remembered. All other texts go
    through the tokenizer whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            source = file.read()
        self.tokenizer = Tokenizer.from_str(source)
        spec = json.loads(source)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding")
        )
        self.joined = ["  ", " \n", "\n ", "\n\n", *(x["content"] for x in spec.get("added_tokens") or [])]
        self.line_feed = self._encode(["\n"])[0]
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that follow a space or start with a line feed: many a call, told apart by the line feeds."""
        out: dict[str, bytes] = {}
        mark = np.frombuffer(self.line_feed, np.uint32)[0]
        for at in range(0, len(words), 50):
            part = words[at : at + 50]
            text = "".join(w if w[0] == "\n" else "\n " + w for w in part)
            coded = self._encode([text])[0]
            cuts = [*(np.flatnonzero(np.frombuffer(coded, np.uint32) == mark) * 4).tolist(), len(coded)]
            for word, a, b in zip(part, cuts, cuts[1:]):
                out[word] = coded[a if word[0] == "\n" else a + 4 : b]
        return out

    def _cut(self, text: str) -> list[str] | None:
        if text[-1:].isspace() or _OTHER_SPACE.search(text) or any(x in text for x in self.joined):
            return None
        return text.replace("\n", " \n").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        if not self.by_word:
            return self._encode(texts)
        cut = [self._cut(t) for t in texts]
        heads = self._encode([t if c is None else c[0] for t, c in zip(texts, cut)])
        words = [w for c in cut if c for w in c[1:]]
        found = list(map(self.words.get, words))
        missing = list({w for w, ids in zip(words, found) if ids is None})
        if missing:
            new = self._encode_words(missing)
            found = [ids or new[w] for w, ids in zip(words, found)]
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
            self.words.update(new)
        out, at = [], 0
        for head, c in zip(heads, cut):
            n = len(c) - 1 if c else 0
            out.append(b"".join([head, *found[at : at + n]]))
            at += n
        return out


@cache
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this process: the next tasks of a Python worker find the words of earlier ones."""
    return TextEncoder(path)


def write_tokens(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts into a new token store in the run folder and return it read back.

    Each document's ids end with ``end_id``; a null or empty text has that id
    alone. Repeated doc_ids are documents of their own; a null one comes first.
    Only doc_id and text are used. The tokenizer file must be readable on every
    executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        encoder, shard, done = shared_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                coded = [x + end for x in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                size = np.array([len(x) // 4 for x in coded])
                ids, starts = pack_lists(np.frombuffer(b"".join(coded), "<u4"), size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "shard": pa.array([shard] * len(size), pa.int32()),
                    "shard_start": done + np.cumsum(size) - size, "n_tokens": size, "ids": pa.array(ids, pa.binary()),
                    "block_starts": pa.array(starts, pa.list_(pa.int32())),
                })
                done += int(size.sum())

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(encode, STORE), "tokens")


def token_ids(coded: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row of a token store."""
    size = coded.column("n_tokens").to_numpy()
    starts = [np.asarray(x, np.int32) for x in coded.column("block_starts").to_pylist()]
    return iter(np.split(unpack_lists(coded.column("ids").to_pylist(), starts, size), np.cumsum(size)[:-1]))


def token_index(store: DataFrame) -> DataFrame:
    """Per document of a token store: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is of the ids, read from the store, as little-endian unsigned
    32-bit integers.
    """
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row for each writing task
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                crc = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in token_ids(part)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "shard", "shard_start", "n_tokens")), pa.array(crc, pa.int64())],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    checked = store.mapInArrow(check, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return checked.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document of a data folder and index the stored ids.

    ``tokenizer_dir`` holds the tokenizer's file; it defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_index(write_tokens(read_table(spark, data_dir, "documents"), path))
