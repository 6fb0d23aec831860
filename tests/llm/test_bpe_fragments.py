"""Encoding by forced boundaries against the tokenizer's own encoding; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe_fragments

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe_fragments.TOKENIZER_FILE)
PIECES = ["a", "b", "S", "'", "'s", "İ", "́", "e", "é", "Σ", " ", "\n", "\x1c", "\x85", "\xa0", "<|endoftext|>", "<|", "1", "²",
          "日", "本", "😀", "‍", "!", "\x00", "\x7f", "ß", "ǅ", "한", "ᄒ", "zq", "xj"]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def ids_of(encoder: bpe_fragments.FragmentEncoder, text: str) -> list[int]:
    return list(memoryview(encoder.encode(text.encode())).cast("I"))


def test_ids_are_the_tokenizers_own(plain, monkeypatch):
    monkeypatch.setattr(bpe_fragments, "PART_BYTES", 7)
    monkeypatch.setattr(bpe_fragments, "CACHED", 50)
    encoder, rng = bpe_fragments.FragmentEncoder(PATH), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        assert ids_of(encoder, text) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_tables_come_back(spark, plain):
    texts = ["The Cat's  hat\n", None, "", " \t", "twice", "twice", "x " * 40_000, "q" * 5000, "<|endoftext|>end"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "")], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe_fragments.decode_ids(bpe_fragments.encode_texts(table, PATH), PATH).collect()}
    assert len(found) == len(texts) + 1 and None in found
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert list(memoryview(found[i].ids).cast("I")) == ids
        assert found[i].text == plain.decode(ids, skip_special_tokens=False)
    assert bpe_fragments.encode_texts(table.limit(0), PATH).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe_fragments.FragmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_digests(spark, plain, sf_small):
    documents = bpe_fragments.read_table(spark, sf_small, "documents").where(F.col("doc_id") < 40).collect()
    found = {r.doc_id: r for r in bpe_fragments.document_encodings(spark, sf_small).collect()}
    for row in documents:
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()
