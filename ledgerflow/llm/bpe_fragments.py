"""Byte-pair encoding by forced boundaries, and decoding.

A merge always makes a vocabulary token. Two neighbouring bytes that stand
side by side inside no token are therefore never merged, whatever lies around
them: the text can be cut between them, each fragment encoded by itself, and
the ids concatenated. White space is cut first, since no token holds any; then
each distinct word is cut at its forced boundaries. The ids of words are
remembered, so that a repeated one is looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from ledgerflow.llm.common import read_table
from ledgerflow.llm.words import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED = 500_000  # words, and pieces of words, remembered by a Python worker
CACHED_BYTES = 64  # longer ones are not remembered
PART_BYTES = 1 << 20  # a longer text is encoded in parts of about this size
_SPACE = re.compile(rb"[ \t-\r]")


def byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: printable ones as they are, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class FragmentEncoder:
    """Ids of whole texts, as the tokenizer's own ``encode`` without special tokens added gives them.

    For byte-level BPE tokenizers that turn white space into a space and split
    by a pattern that keeps none of it; others raise ValueError. Special
    tokens' strings in a text become their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or []
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or not spec["normalizer"]:
            raise ValueError(f"{path} is not a BPE tokenizer that splits by words")
        pattern = steps[0]["pattern"]["Regex"]
        self.split_ascii = regex.compile(pattern).findall
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.letters = byte_letters()
        self.special = [t["content"].encode() for t in spec["added_tokens"]]

        suffix = spec["model"]["end_of_word_suffix"] or ""
        inner = spec | {"model": spec["model"] | {"end_of_word_suffix": None}}
        self.inner, self.last = Tokenizer.from_str(json.dumps(inner)).model, self.tokenizer.model
        tokens = (t.removesuffix(suffix) for t in spec["model"]["vocab"])
        self.joined = {pair for token in tokens for pair in zip(token, token[1:])}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _fragments(self, piece: str) -> Iterator[int]:
        """Ids of one piece of the tokenizer's own split, fragment by fragment."""
        text = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        start = 0
        for at, pair in enumerate(zip(text, text[1:]), 1):
            if pair not in self.joined:
                yield from (t.id for t in self.inner.tokenize(text[start:at]))
                start = at
        yield from (t.id for t in self.last.tokenize(text[start:]))

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            found = array("I", self._fragments(piece)).tobytes()
            if len(piece) <= CACHED_BYTES:
                self.pieces[piece] = found
        return found

    def _split(self, word: str) -> list[str]:
        if word.isalpha():
            return [word]
        return self.split_ascii(word) if word.isascii() else [p for p, _ in self.split(word)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        text = b" ".join(words)
        if any(s in text for s in self.special):
            return [array("I", self.tokenizer.encode(w.decode(), add_special_tokens=False).ids).tobytes() for w in words]
        normal = self.normalize(text.decode()).split(" ")
        if len(normal) != len(words):  # other white space became a space inside a word
            normal = [self.normalize(w.decode()) for w in words]
        return [b"".join(map(self._piece, self._split(w))) for w in normal]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        while start < len(text):
            cut = _SPACE.search(text, start + PART_BYTES)
            end = cut.start() if cut else len(text)
            words = text[start:end].split()
            found = list(map(self.words.get, words))
            if None in found:
                unknown = list({w for w, ids in zip(words, found) if ids is None})
                parts = [unknown[i : i + 200] for i in range(0, len(unknown), 200)]
                new = {w: ids for part in parts for w, ids in zip(part, self._encode_words(part))}
                found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
                self.words.update((w, ids) for w, ids in new.items() if len(w) <= CACHED_BYTES)
                for known in (self.words, self.pieces):
                    if len(known) > CACHED:
                        known.clear()
            out.append(b"".join(found))
            start = end
        return b"".join(out)


@cache
def shared_encoder(path: str) -> FragmentEncoder:
    """The encoder of this process: the next tasks of a Python worker find the words of earlier ones."""
    return FragmentEncoder(path)


@cache
def token_texts(path: str) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    return [(tokenizer.id_to_token(i) or "").encode() for i in range(max(tokenizer.get_vocab().values()) + 1)]


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ``ids`` of each row of ``documents``: its token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids, repeated rows stay, and an empty table
    gives an empty one. Only doc_id and text are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for part in (p for batch in batches for p in text_slices(batch)):
            ids = [encoder.encode(t or b"") for t in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: the tokens' texts with a space between, special tokens included.

    This is what a tokenizer without a decoder of its own returns; one with a
    decoder raises ValueError. No ids give an empty text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        if json.load(file).get("decoder"):
            raise ValueError(f"{tokenizer_path} has a decoder of its own")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = token_texts(tokenizer_path)
        for part in (p for batch in batches for p in text_slices(batch, "ids")):
            ids = part.column("ids")
            decoded = [b" ".join(map(texts.__getitem__, memoryview(i).cast("I"))) for i in ids.to_pylist()]
            text = pa.array(decoded, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: doc_id, n_tokens, and digests of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
