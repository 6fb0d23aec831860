"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies of all its documents
are certain as often as they fit; the rest is a sample in which documents are
ranked by random odds over inclusion odds and taken until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)  # of the sources in their order, repeating
SHARE = 1.5  # size of the mix over the size of all documents
MOST_COPIES = 2.0  # a source's target over its size, at most
BINS = 1 << 16  # steps in which the sampling threshold is searched


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(*keys: str | Column, seed: int = 0) -> Column:
    """A uniform number between 0 and 1 that only depends on the keys and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source: source, source_size, target.

    ``sizes`` has source and size. Sources in code point order, null last,
    weigh ``weights``, repeating, and share ``share`` times the size of all. No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight, until none exceeds it. The windows run over one row a source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumns({
        "weight": F.get(cycle, place % len(weights)), "cap": F.col("source_size") * F.lit(most),
        "total": F.sum("source_size").over(Window.partitionBy()) * F.lit(share),
    }).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources reach their caps in the order of cap over weight. With the first
    # ones full, the rest share by weight at some level; the first source not
    # full at its level shows where that ends.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumns({"level": (F.col("total") - full) / rest, "nth": F.row_number().over(order)})
    reached = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("nth", "level"))).over(Window.partitionBy())
    share_of = F.coalesce(reached["level"] * F.col("weight"), F.col("cap"))
    return levels.select("source", "source_size", F.least("cap", share_of).alias("target"))


def _same_source(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null with null; Spark broadcasts the side of one row a source if it is small enough."""
    b = b.withColumnRenamed("source", "_source")
    return a.join(b, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def sampled() -> Column:
    """Whether the sample holds a document, by its rank and its source's plan."""
    flipped = F.coalesce(F.col("rank") == F.col("flip"), F.lit(False))
    return F.coalesce(F.col("rank") < F.col("cut"), F.lit(False)) != flipped


def inclusion_scale(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """Per source, the factor that makes a document's size its inclusion chance: source, scale.

    ``needs`` has source and need, the words that its sample should hold. A
    chance is at most 1; the scale makes all chances times sizes add up to
    need. It is found over the distinct sizes of a source, the largest first,
    without those above need. A source whose other documents do not add up to
    need has no row: they are all certain.
    """
    sizes = _same_source(sized.groupBy("source", "size").agg(F.count("*").alias("n")), needs.where("need > 0")).where("size <= need")
    largest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    sure = F.coalesce(F.sum(F.col("n") * F.col("size")).over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares = F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")).over(largest_first.rowsBetween(0, Window.unboundedFollowing))
    scaled = sizes.withColumn("scale", F.try_divide(F.col("need") - sure, squares))
    return scaled.where(F.col("scale") * F.col("size") <= 1).groupBy("source").agg(F.max_by("scale", "size").alias("scale"))


def rank() -> Column:
    """A document's place in its source's order, from 0 to 1: the lowest are taken. Null without words.

    The order is that of random odds over inclusion odds. Documents with more
    words than the whole sample needs follow after all others.
    """
    chance = F.least(F.coalesce("scale", F.lit(1.0)) * F.col("size"), F.lit(1.0))
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    return F.when(F.col("size") > F.col("need"), (1 + F.col("draw")) / 2).when(F.col("size") > 0, odds / (1 + odds) / 2)


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How to take each source: source, source_size, target, certain, need, scale, cut, flip.

    ``sized`` has source, size and draw. A document is taken ``certain`` times,
    and once more if its rank is below ``cut``. Of all places to cut, that whose
    sample comes nearest to the words needed is chosen. The document with the
    rank ``flip`` is taken if it otherwise were not, or the reverse, where that
    comes nearer still.
    """
    certain = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = targets.withColumn("certain", certain).withColumn("need", F.col("target") - F.col("certain") * F.col("source_size"))
    plan = stored(_same_source(plan, inclusion_scale(sized, plan.select("source", "need")), "left"), "needs")
    ranked = _same_source(sized, plan.where("need > 0").select("source", "scale", "need")).withColumn("rank", rank()).where("rank is not null")
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    # The cut's bin comes from one sum for each source and bin, its place in the bin from the few documents there.
    in_order = Window.partitionBy("source").orderBy("bin")
    bins = ranked.groupBy("source", "bin", "need").agg(F.sum("size").alias("in_bin"))
    last = bins.withColumn("before", F.sum("in_bin").over(in_order) - F.col("in_bin")).where(
        F.col("before") <= F.col("need")).groupBy("source").agg(F.max(F.struct("bin", "before")).alias("last"))
    near = _same_source(ranked, last).where(F.col("bin") == F.col("last.bin")).groupBy("source", "rank", "need", "last.before").agg(
        F.sum("size").alias("size"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cut = lambda words, at: F.struct(F.abs(words - F.col("need")).alias("off"), at.alias("cut"), (F.col("need") - words).alias("short"))
    above = F.col("rank") + F.greatest(F.col("rank"), F.lit(1e-300)) * 1e-15  # just over the rank
    cuts = near.withColumn("taken", taken).select("source", F.explode(F.array(
        cut(F.col("taken") - F.col("size"), F.col("rank")), cut(F.col("taken"), above))).alias("cut")).groupBy("source").agg(F.min("cut").alias("best"))
    cuts = cuts.select("source", "best.cut", "best.short")
    change = F.when(F.col("rank") < F.col("cut"), -F.col("size")).otherwise(F.col("size"))
    off = F.abs(F.col("short") - change)
    flips = _same_source(ranked, cuts).where(off < F.abs("short")).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "rank"))["rank"].alias("flip"))
    return _same_source(_same_source(plan, cuts, "left"), flips, "left").select(
        "source", "source_size", "target", "certain", "need", "scale", "cut", "flip")


def _copies(documents: DataFrame, seed: int) -> DataFrame:
    """``documents`` as a column ``row``, with size, source_size, target and copies beside it."""
    sized = documents.select(
        F.struct(*documents.columns).alias("row"), "source", word_count(F.col("text")).alias("size"), draw("doc_id", "text", seed=seed).alias("draw"))
    kept = stored(sized.select("source", "size", "draw"), "sizes")
    plan = stored(sampling_plan(kept, source_targets(kept)), "mix")
    return _same_source(sized, plan).withColumn("rank", rank()).select(
        "row", "size", "source_size", "target", (F.col("certain") + sampled().cast("long")).cast("long").alias("copies"))


def copies_taken(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with size, source_size, target and copies, how often the mix takes each.

    Needs doc_id, text and source. A null text has size 0, and null is a source
    of its own. After whole copies, larger documents are likelier to be taken
    once more, so that a sample's words stay near what is needed. The choice
    depends on doc_id, text and ``seed`` alone, so reruns agree, and rows equal
    in both are taken alike. Columns of the input with the names of added ones
    are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    return _copies(documents, seed).select(*[F.col(f"row.{c}") for c in documents.columns if c not in added], *added)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, size, source_size, target and taken, the words that the mix takes of each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies_taken(documents).select("doc_id", "size", "source_size", "target", taken)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged."""
    taken = _copies(documents, 0).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
