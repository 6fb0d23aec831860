"""Chat formatting: render conversations with a template, and read turns and loss text back from the result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.chat_template import compile_template, unescape_controls, unescape_line

START, END = "<|im_start|>", "<|im_end|>\n"
#: One marked block per turn; assistant texts are what a model learns to write.
TURN_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
PART_CHARS = 1 << 20  # a longer conversation is stored in several parts
BATCH_ROWS = 500

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, column: str = "") -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[column]) if column else 100
        if size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Render each conversation: conv_id, part, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns come in the order of turn (null first), then role and text, and
    repeated rows are turns of their own; null roles and texts count as empty.
    Rows with a null conv_id form one conversation. Most conversations have
    one row; one of over ``part_chars`` characters continues in further parts,
    so neither its turns nor its result are ever held whole. ``loss_spans``
    are the code point ranges of ``formatted`` under generation markers, one
    for each piece the template writes there.
    """

    def parts(conv_id: int | None, rows: Iterator[dict], render) -> Iterator[dict]:
        messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
        part, texts, spans, size = 0, [], [], 0
        for text, generated in render(messages=messages):
            if size and size + len(text) > part_chars:
                yield {"conv_id": conv_id, "part": part, "formatted": "".join(texts), "loss_spans": spans}
                part, texts, spans, size = part + 1, [], [], 0
            if generated:
                spans.append({"start": size, "end": size + len(text)})
            texts.append(text)
            size += len(text)
        yield {"conv_id": conv_id, "part": part, "formatted": "".join(texts), "loss_spans": spans}

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        groups = groupby(_rows(batches), key=lambda r: r["conv_id"])
        return _batches((p for key, rows in groups for p in parts(key, rows, render)), FORMATTED, "formatted")

    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(F.col("conv_id").cast("long"), *order[1:]).repartition("conv_id").sortWithinPartitions(*order)
    return ordered.mapInArrow(
        render_all, "conv_id long, part int, formatted string, loss_spans array<struct<start: int, end: int>>")


def read_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a text that ``TURN_TEMPLATE`` wrote, given in parts."""
    rest = ""
    for part in parts:
        *turns, rest = (rest + part).split(END)
        for turn in turns:
            role, _, text = turn.removeprefix(START).partition("\n")
            yield unescape_line(role), unescape_controls(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Per conversation: n_turns; turns_sha256 over role, line feed, text and line
    feed of every turn; loss_chars and loss_sha256 of the unescaped text under
    the loss spans; formatted_chars. Hashes are of UTF-8, in lower-case hex.
    """

    def digest(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

        def texts() -> Iterator[str]:
            for row in rows:
                text = row["formatted"]
                counts["formatted_chars"] += len(text)
                for span in row["loss_spans"]:
                    learned = unescape_controls(text[span["start"] : span["end"]])
                    counts["loss_chars"] += len(learned)
                    loss_hash.update(learned.encode())
                yield text

        for role, text in read_turns(texts()):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        return {"conv_id": conv_id, "turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()} | counts

    def digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda r: r["conv_id"])
        return _batches((digest(key, rows) for key, rows in groups), DIGESTS)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        digest_all,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
