"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerflow.llm.byte_gru import ByteGRU
from ledgerflow.llm.common import in_fold, limit_batches, read_table
from ledgerflow.llm.words import text_bytes, text_slices

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 1500  # documents of each language that the network is trained on, about
WINDOWS = 3  # training windows of a document
WINDOW_CHARS = 96
STEPS, BATCH, RATE = 250, 192, 0.02
CHUNK = 256  # bytes of a text that pass through the network as one sequence
SLICE_BYTES = 1 << 20
FOLDS, HELD_OUT = 4, 2
MIN_SCORE = 0.3  # below, the labels of a text are close to chance


@dataclass
class LanguageModel:
    """The languages learned, and the network whose labels are their indexes."""

    languages: list[str]
    network: ByteGRU | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Mean label probabilities over all bytes of each text: (text, language); zeros for an empty text."""
        raw, first = text_bytes(texts)
        size = np.diff(first)
        chunks = -(-size // CHUNK)
        owner = np.repeat(np.arange(len(size)), chunks)
        chunk_no = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = first[owner] + chunk_no * CHUNK
        length = np.minimum(CHUNK, first[owner + 1] - start)
        out = np.zeros((len(size), len(self.languages)))
        for at in range(0, len(owner), SLICE_BYTES // CHUNK):
            part = slice(at, at + SLICE_BYTES // CHUNK)
            step = np.arange(min(CHUNK, length[part].max()))[:, None]
            valid = step < length[part]
            data = np.where(valid, raw[np.minimum(start[part] + step, len(raw) - 1)], 0).astype(np.intp)
            pooled = np.einsum("tbk,tb->bk", self.network.label_positions(data, valid), valid.astype(np.float32))
            np.add.at(out, owner[part], pooled)
        return out / np.maximum(size, 1)[:, None]


def training_windows(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> list:
    """Short pieces of a bounded sample of labelled documents, for the driver: (lang, piece), in a fixed order.

    About ``per_language`` distinct texts of each language are chosen by their
    hash, with ``WINDOWS`` pieces from anywhere in each. Copies count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("text_key"))
    counts = {r.lang: r["count"] for r in usable.select("lang", "text_key").distinct().groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = lambda salt: (F.xxhash64("text", F.lit(salt)) / F.lit(float(1 << 64)) + F.lit(0.5))
    pieces = [
        F.substring("text", (draw(k + 1) * F.greatest(F.length("text") - WINDOW_CHARS, F.lit(1))).cast("int") + 1, F.lit(WINDOW_CHARS))
        for k in range(WINDOWS)
    ]
    chosen = usable.where(draw(0) < F.try_element_at(share, "lang"))
    texts = chosen.select("lang", "text_key", F.array(*pieces).alias("pieces")).distinct()
    return sorted(tuple(r) for r in texts.select("lang", F.explode("pieces").alias("piece")).collect())


def fit_language_model(labelled: DataFrame, units: int = 12, steps: int = STEPS) -> LanguageModel:
    """Train on the text and non-null lang of a bounded sample of ``labelled`` (see ``training_windows``)."""
    windows = training_windows(labelled)
    languages = sorted({lang for lang, _ in windows})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    texts = [piece.encode()[: WINDOW_CHARS] for _, piece in windows]
    data = np.zeros((WINDOW_CHARS, len(texts)), np.intp)
    for i, text in enumerate(texts):
        data[: len(text), i] = np.frombuffer(text, np.uint8)
    valid = np.arange(WINDOW_CHARS)[:, None] < np.array([len(t) for t in texts])
    label = np.array([languages.index(lang) for lang, _ in windows])
    network = ByteGRU(len(languages), units)
    # each language is drawn equally often
    order = np.random.default_rng(3)
    drawn = np.concatenate([order.choice(np.flatnonzero(label == k), len(label) // len(languages) + 1) for k in range(len(languages))])
    network.fit(data[:, drawn], valid[:, drawn], label[drawn], steps, BATCH, RATE)
    return LanguageModel(languages, network)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, the mean probability of that language over all bytes of the text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model has learned no language. A model of one language gives
    that one with score 1. Columns lang_pred and score of the input are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    if model.network is None:
        known = has_letter & F.lit(bool(model.languages))
        return kept.withColumns({
            "lang_pred": F.when(known, F.lit(next(iter(model.languages), UNKNOWN))).otherwise(F.lit(UNKNOWN)),
            "score": known.cast("double"),
        })

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(model.languages)
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                scores = model.scores(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, languages.take(pa.array(scores.argmax(axis=1))), pa.array(scores.max(axis=1))],
                    names=[*part.schema.names, "lang_pred", "score"])

    limit_batches(documents.sparkSession)
    labelled = kept.mapInArrow(label, schema)
    return labelled.withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(F.lit(UNKNOWN)),
        "score": F.when(has_letter, F.least("score", F.lit(1.0))).otherwise(F.lit(0.0)),
    })


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    model = fit_language_model(documents.where(~held_out))
    labelled = predict_language(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in a language that their own labels teach.

    Documents go that have no letter, or in which no language reaches a mean
    probability of ``min_score``. If no document has a label, all with a letter stay.
    """
    model = fit_language_model(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    # Under names of their own, no column of the documents is taken for a result.
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)]
    found = predict_language(documents.toDF(*names), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select(*names).toDF(*documents.columns)
