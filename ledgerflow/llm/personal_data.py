"""Personal data in texts: fixed patterns, and identifiers found by the company they keep.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds teach lexical patterns, the word before or after an identifier.
A pattern scores by how many of the values around it are known, a value by the
patterns it stands in, and both are scored in turn; values in a high-scoring
pattern are personal data of its kind, whatever they look like.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")
# The patterns scan a text once: a look-behind starts them only at the front of
# a run of their characters, or right after the last match, and no part is tried again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: A word with a digit or @, without punctuation behind it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[\p{L}0-9])?"
CONTEXT_CHARS = 40  # text around a candidate in which its neighbour words are read
ROUNDS = 3
MIN_SCORE = 0.8
MIN_VALUES = 5  # known values that a pattern needs


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into blocks as long as there are blocks, so that work on whole blocks stays small in long texts."""
    size = F.greatest(F.lit(16), F.ceil(F.sqrt(F.size(values))).cast("int"))
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * size + 1, size))


def _running_sums(values: Column) -> Column:
    """The sums of the first 0, 1, 2 and so on values; each step copies the array, so it must be short."""
    return F.aggregate(values, F.array(F.lit(0)).cast("array<int>"), lambda done, x: F.concat(
        done, F.array(F.element_at(done, -1) + x)).cast("array<int>"))


def _ends(lengths: Column) -> Column:
    """Where each of consecutive parts ends."""

    def joined(sums: Column) -> Column:
        return _named(_running_sums(F.transform(sums, lambda s: F.element_at(s, -1))), lambda before: F.flatten(F.transform(
            sums, lambda s, i: F.transform(F.slice(s, F.lit(2), F.size(s)), lambda x: x + F.get(before, i)))))

    return _named(lengths, lambda parts: _named(F.transform(_blocks(parts), _running_sums), joined))


def _located(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: array of (start, end, value, before, after), in code points."""

    def places(cut: Column) -> Column:
        gap = lambda i: F.get(cut["gaps"], i)
        lengths = F.transform(cut["found"], lambda value, i: F.length(gap(i)) + F.length(value))
        return _named(_ends(lengths), lambda ends: F.transform(cut["found"], lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
            F.right(gap(i), F.lit(CONTEXT_CHARS)).alias("before"), F.substring(gap(i + 1), 1, CONTEXT_CHARS).alias("after"))))

    # the gaps between matches give their places
    return _named(F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), places)


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


SPAN = "struct<start:int,kind:int,end:int>"


def _spans_of(text: Column, kind: str, number: int) -> Column:
    matches = F.filter(_located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the fixed patterns by start and kind; a match that fails its test is dropped, not retried."""
    found = []
    for number, kind in enumerate(KINDS):
        spans = _spans_of(text, kind, number)
        sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
        possible = text.contains(sign) if sign else text.rlike("[0-9]")
        found.append(F.when(possible, spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def learned_spans(candidates: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE, min_values: int = MIN_VALUES) -> DataFrame:
    """Spans that high-scoring contexts give away: row_key, start, kind, end.

    ``candidates`` has row_key, start, end, value, before, after (the neighbour
    words; empty: none) and kind (null if no fixed pattern covers it). Only
    distinct pairs of pattern and value count, so a text copied many times
    teaches no more than once.
    """
    sides = F.explode(F.array(F.concat(F.lit("before "), "before"), F.concat(F.lit("after "), "after")))
    seen = candidates.select("value", "kind", sides.alias("pattern")).where("pattern not in ('before ', 'after ')")
    edges = stored(seen.distinct(), "pattern_edges")
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores, patterns = known, None
    width = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
    for _ in range(rounds):
        support = edges.select("pattern", "value").distinct().join(scores, "value").groupBy("pattern", "kind").agg(
            F.sum("score").alias("support"), F.count_if(F.col("score") == 1.0).alias("seeds"))
        patterns = stored(support.join(width, "pattern").where(F.col("seeds") >= min_values).select(
            "pattern", "kind", (F.col("support") / (F.col("values") + 1)).alias("trust")), "patterns")
        doubt = F.exp(F.sum(F.log(1.0 - F.col("trust"))))  # no pattern has trust 1
        new = edges.where("kind is null").select("pattern", "value").distinct().join(patterns, "pattern").groupBy(
            "value", "kind").agg((1 - doubt).alias("score")).where(F.col("score") >= min_score / 2)
        scores = known.unionByName(new.join(known.select("value"), "value", "left_anti"))
    trusted = patterns.where(F.col("trust") >= min_score)
    unseen = candidates.where("kind is null").drop("kind").withColumn("pattern", sides)
    best = F.max_by("kind", F.struct("trust", "kind")).alias("kind")
    return unseen.join(trusted, "pattern").groupBy("row_key", "start", "end").agg(best)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, base (spans of the fixed patterns) and spans (those and the learned ones).

    A span is (start, kind, end), in code points, the end exclusive, with the
    kind's place in ``KINDS``. Learned spans overlap no other. A null or empty
    text has none. Rows equal in doc_id and text get the same spans; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    number_like = F.when(text.rlike("[0-9@]"), _located(text, CANDIDATE))
    found = stored(documents.select(
        F.col("doc_id").cast("long"), F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")).alias("row_key"),
        base_spans(text).alias("base"), number_like.alias("candidates")), "base_spans")
    meeting = lambda spans, start, end: F.filter(spans, lambda s: (s["start"] < end) & (s["end"] > start))
    block = found.select("row_key", "base", F.explode(_blocks(F.col("candidates"))).alias("block")).where(F.size("block") > 0)
    near = meeting("base", F.col("block")[0]["start"], F.element_at("block", -1)["end"])
    each = block.select("row_key", near.alias("base"), "block").select("row_key", "base", F.explode("block").alias("c")).distinct()
    covering = meeting("base", F.col("c.start"), F.col("c.end"))
    words = lambda side: F.split(F.lower(F.trim(F.regexp_replace(f"c.{side}", r"\s+", " "))), " ")
    candidates = stored(each.select(
        "row_key", "c.start", "c.end", F.lower("c.value").alias("value"), F.get(covering, F.lit(0))["kind"].alias("kind"),
        F.element_at(words("before"), -1).alias("before"), F.get(words("after"), F.lit(0)).alias("after")), "candidates")
    learned = learned_spans(candidates).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("learned"))  # of one text
    both = F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "learned")))
    return found.select("doc_id", "row_key", "base").join(learned, "row_key", "left").select("doc_id", "base", both.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document; base_sha256 is of the fixed patterns' spans alone."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
