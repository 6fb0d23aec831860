"""The trie of conversation prefixes: which conversations begin alike, and what computing shared beginnings once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.llm.euler_tour import subtree_totals, tour_positions
from ledgerflow.llm.mixing import word_count

CHUNK_BITS = 16  # a conversation is worked on in chunks of up to 2 ** 16 turns
ID_BITS = 12  # ids are joined to texts in ranges of 2 ** 12
DIGESTS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])


def conversation_prefixes(turns: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """One row per conversation and prefix of at least one turn, stored.

    Columns: conv_id, depth (its turns), high and low (the prefix's key), the
    same of the prefix without its last turn as parent_high and parent_low, and
    n_words of the last turn. Turns are put in ``order``, nulls first, then by
    role and text. The key combines hashes of each turn with its place, so it
    can be accumulated over parts of a conversation: a very long one is spread
    over many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    sort = [F.col(c).asc_nulls_first() for c in ("conv_id", *order, "role", "text")]
    ordered = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), *order, role, text)
    marked = stored(ordered.repartitionByRange(*sort).sortWithinPartitions(*sort).select(
        "conv_id", F.monotonically_increasing_id().alias("place"), F.xxhash64("role", "text").alias("mark"),
        F.xxhash64("text", "role").alias("mark_2"), word_count(F.col("text")).alias("n_words")), "turns")

    chunked = marked.withColumn("chunk", F.shiftright("place", CHUNK_BITS))
    chunk = ["conv_id", "chunk"]
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*chunk).orderBy("place")
    sizes = chunked.groupBy(*chunk).agg(F.count("*").alias("n")).select(*chunk, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = chunked.join(sizes, chunk).withColumn("depth", F.col("before") + F.row_number().over(so_far)).withColumns({
        "own_high": F.xxhash64("depth", "mark"), "own_low": F.xxhash64("mark_2", "depth")})
    keys = placed.groupBy(*chunk).agg(F.bit_xor("own_high").alias("h"), F.bit_xor("own_low").alias("l")).select(
        *chunk, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in "hl"])
    high, low = (F.bit_xor(c).over(so_far).bitwiseXOR(F.col(b)) for c, b in (("own_high", "h"), ("own_low", "l")))
    found = placed.join(keys, chunk).select("conv_id", "depth", "n_words", "own_high", "own_low", high.alias("high"), low.alias("low"))
    return stored(found.select(
        "conv_id", "depth", "high", "low", F.col("high").bitwiseXOR(F.col("own_high")).alias("parent_high"),
        F.col("low").bitwiseXOR(F.col("own_low")).alias("parent_low"), "n_words"), "prefixes")


def prefix_nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes with what their subtrees hold and save.

    ``prefixes`` comes from ``conversation_prefixes``; ``conversations`` has the
    distinct conv_id of all conversations, also of those without turns, which
    end at the root. Per node: high and low (its key, 0 and 0 for the root),
    conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree) and saved_tokens: the
    words of each last turn in its subtree, once for each member but one. No
    conversations give no nodes.

    Nodes that pass all members on to one child form a run, and the tour is
    ranked by runs: most of a trie is such tails of single conversations.
    """
    zero = F.lit(0).cast("long")
    shared = prefixes.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("n_words").alias("n_words"),
        F.min("parent_high").alias("parent_high"), F.min("parent_low").alias("parent_low"))
    root = conversations.agg(F.min("conv_id").cast("long").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("high"), zero.alias("low"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("n_words"),
        F.lit(None).cast("long").alias("parent_high"), F.lit(None).cast("long").alias("parent_low"))
    nodes = stored(shared.unionByName(root), "nodes")
    parents = nodes.select(
        F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.struct("conv_id", "n_convs").alias("parent_run"))
    nodes = stored(nodes.join(parents, ["parent_high", "parent_low"], "left").withColumn("run", F.struct("conv_id", "n_convs")).drop(
        "parent_high", "parent_low"), "nodes")

    runs = nodes.groupBy("run").agg(F.min(F.struct("depth", "parent_run")).alias("top"), F.max("depth").alias("bottom"))
    runs = stored(runs.select("run", F.col("top.depth").alias("top"), F.col("top.parent_run").alias("parent"), "bottom"), "runs")
    tour = tour_positions(runs.select(F.col("run").alias("node"), "parent", (F.col("bottom") - F.col("top") + 1).alias("length")))
    placed = nodes.join(runs.drop("parent").join(tour.select(F.col("node").alias("run"), "enter", "leave", "n_children"), "run"), "run")
    inner = F.col("depth") < F.col("bottom")
    steps = stored(placed.select(
        "high", "low", "conv_id", "depth", F.col("parent_run.conv_id").alias("parent_conv_id"), "n_convs",
        F.when(inner, F.lit(1)).otherwise(F.col("n_children")).cast("long").alias("n_children"),
        (F.col("enter") + F.col("depth") - F.col("top")).alias("enter"), (F.col("leave") + F.col("bottom") - F.col("depth")).alias("leave"),
        (~inner & (F.col("n_children") == 0)).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), "steps")
    totals = subtree_totals(steps, ["conv_id", "depth"], ["n_leaves", "saved_tokens"])
    return steps.drop("enter", "leave", "n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"])


def conversation_ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends: conv_id, high, low."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "high", "low")).alias("last"))
    zero = F.lit(0).cast("long")
    return conversations.select(F.col("conv_id").cast("long")).join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.high", zero).alias("high"), F.coalesce("last.low", zero).alias("low"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node (high, low), the SHA-256 of its conv_ids in ascending order, joined by commas, as lower-case hex.

    The ids are joined to texts by ranges first. The digest then reads a node's
    texts one after the other, so that it never holds a large group.
    """
    part = F.shiftright("conv_id", ID_BITS).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = ends.groupBy("high", "low", part).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for (high, low), own in groupby(rows, key=lambda r: r[:2]):
            sha = hashlib.sha256(next(own)[3].encode())
            for row in own:
                sha.update(f",{row[3]}".encode())
            found.append((high, low, sha.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], schema=DIGESTS)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], schema=DIGESTS)

    ordered = texts.repartition("high", "low").sortWithinPartitions("high", "low", "part")
    return ordered.mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_summary(turns: DataFrame, conversations: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, role, text and the columns of ``order``), each with ends_sha256.

    Null roles and texts count as empty, repeated rows are turns of their own,
    rows with a null conv_id take no part, and other columns are ignored.
    """
    conversations = stored(conversations.where("conv_id is not null").select("conv_id").distinct(), "conversations")
    prefixes = conversation_prefixes(turns, order)
    nodes = prefix_nodes(prefixes, conversations)
    digests = id_digests(conversation_ends(prefixes, conversations))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(digests, ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
