"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles gets ``MINIMA`` minimum hashes. Bands of
whole minima propose pairs. Of every minimum only the lowest ``BITS`` bits are
kept, packed as bit planes; counting equal places estimates the similarity,
corrected for places that agree by chance, and drops most false pairs. The
full shingle sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import ROW_KEY, limit_batches, read_table, stored, with_row_key
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.words import mix, shingle_hashes, text_slices, word_hashes

MINIMA, BITS = 256, 4
BANDS, ROWS = 32, 4  # a pair of similarity 0.8 shares no band once in 20 million
WORDS = MINIMA // 64
#: How far the estimate may lie below the similarity asked for: 4 standard deviations at 0.8, and more.
MARGIN = 0.11
#: Documents that are still unconnected get that many more minima, of one bit each. Their estimate lies 4 standard deviations below at most.
MORE_MINIMA, MORE_MARGIN = 4096, 0.04
SHINGLE_WORDS = 5
PERCENT = 80

_FACTORS, _MORE_FACTORS = (
    np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for seed, n in ((11, MINIMA), (12, MORE_MINIMA)))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and their offsets."""
    hashes, first = shingle_hashes(*word_hashes(texts), words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate([*sets, hashes[:0]]), np.cumsum([0, *map(len, sets)])


def _minima(hashes: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minimum hashes (factor, set) of non-empty sets."""
    minima = np.empty((len(factors), len(first) - 1), np.uint64)
    part = np.empty_like(hashes)
    for i, factor in enumerate(factors):
        np.multiply(hashes, factor, out=part)
        np.minimum.reduceat(part, first[:-1], out=minima[i])
    return minima


def _plane(minima: np.ndarray, bit: int) -> np.ndarray:
    """One bit of each minimum, packed: (set, word)."""
    return np.packbits((minima >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=0).T.copy().view("<i8")


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (set, band) and bit planes (set, bit * words + word) of non-empty sets."""
    minima = _minima(hashes, first, _FACTORS)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones((1, minima.shape[1]), np.uint64)
    for row in minima[: BANDS * ROWS].reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
        bands = mix(bands + row)
    low = mix(minima)  # minima are small numbers; their mixed bits are even
    planes = [_plane(low, bit) for bit in range(BITS)]
    return bands.T.astype(np.int64), np.concatenate(planes, axis=1)


def further_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bit of each of the ``MORE_MINIMA`` further minima, packed: (set, word). Few are held at a time, as short texts come by the thousand."""
    factors = np.split(_MORE_FACTORS, MORE_MINIMA // MINIMA)
    return np.concatenate([_plane(mix(_minima(hashes, first, some)), 0) for some in factors], axis=1)


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets), and the signature of a non-empty set."""

    def lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(filled * values.shape[1])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_sets(part.column("text"), words)
                size = np.diff(first)
                filled = size > 0
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                at = np.concatenate([first[:-1][filled], first[-1:]])
                bands, planes = signatures(hashes, at) if filled.any() else (np.empty((0, 1), np.int64),) * 2
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": size.astype(np.int64),
                    "set_key": (total[first[1:]] - total[first[:-1]]).astype(np.int64),
                    "bands": lists(bands, filled), "planes": lists(planes, filled),
                })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, n_shingles long, set_key long, bands array<long>, planes array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal minima, from their low bits: places that differ in no plane, less those equal by chance."""
    differ = [
        F.bit_count(reduce(Column.bitwiseOR, [F.get(a, p * WORDS + w).bitwiseXOR(F.get(b, p * WORDS + w)) for p in range(BITS)]))
        for w in range(WORDS)
    ]
    chance = 2.0**-BITS
    return ((1 - sum(differ[1:], differ[0]) / F.lit(float(MINIMA))) - chance) / (1 - chance)


def _more_bits(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """One bit of ``MORE_MINIMA`` further minima for the documents ``ids``, which have words: id, more."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bits = further_bits(*shingle_sets(part.column("text"), words))
                starts = pa.array(np.arange(len(bits) + 1) * bits.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(starts, pa.array(bits.ravel()))], ["id", "more"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInArrow(compute, "id long, more array<long>")


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The pairs are stored first, so that Spark knows their size when it plans
    the join with the texts. Only the set of a travels to b: let b be the end
    that many pairs share.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_sets(part.column("text"), words)
                found = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.astype(np.int64)))
                yield part.drop_columns(["text"]).append_column("shingles", found)

    pairs = stored(pairs.select("a", "b"), "pairs")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    one = texts.join(pairs, texts.id == pairs.a).select("a", "b", "text").mapInArrow(sets, "a long, b long, shingles array<long>")
    other = texts.join(pairs.select(F.col("b").alias("id")).distinct(), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>")
    other = other.select(F.col("id").alias("b"), F.col("shingles").alias("b_shingles"))
    shared = F.size(F.array_intersect("shingles", "b_shingles"))
    union = F.size("shingles") + F.size("b_shingles") - shared
    return one.join(other, "b").where(shared * 100 >= union * percent).select("a", "b")


def _unconnected_pairs(rest: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band, lie in different groups and look similar enough, each once: a, b, their groups, likeness."""
    left, right = (rest.select("key", *[F.col(c).alias(f"{x}_{c}") for c in rest.columns if c != "key"]) for x in "ab")
    likeness = estimated_similarity(F.col("a_planes"), F.col("b_planes"))
    shared = F.filter(F.zip_with("a_bands", "b_bands", lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    differ = F.aggregate(F.zip_with("a_more", "b_more", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    sharper = 1 - differ * 2 / F.lit(float(MORE_MINIMA))  # half of the differing minima agree in one bit
    allowed = (
        (F.col("a_id") < F.col("b_id")) & (F.col("a_group") != F.col("b_group"))
        & (F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent)
        & (likeness >= percent / 100 - MARGIN)
    )
    near = F.when(allowed, (shared[0] == F.col("a_key")) & (sharper >= percent / 100 - MORE_MARGIN))  # the costly tests last
    return left.withColumnRenamed("key", "a_key").join(right, (F.col("a_key") == right.key) & near).select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b"), "a_group", "b_group", likeness.alias("likeness"))


def _best_pairs(pairs: DataFrame) -> DataFrame:
    """For each two groups, the pair that looks most similar."""
    groups = F.least("a_group", "b_group").alias("low"), F.greatest("a_group", "b_group").alias("high")
    return pairs.groupBy(*groups).agg(F.max(F.struct("likeness", "a", "b")).alias("best")).select("best.a", "best.b")


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union. A document with fewer words has one
    shingle, its whole sequence; one without words is linked with nothing.
    ``kept`` marks one document of each group. Needs unique, non-null doc_ids;
    other columns than doc_id and text are ignored.

    Equal sets are collapsed first. Of each band's documents the one that most
    others share bands with is its hub. Each document is compared with the hub
    that looks most similar, and hubs with all of theirs, which joins large
    groups in a step. What shares a band and is still unconnected after that is
    then compared pair by pair, the best of any two groups first, so that no
    link is lost. These documents get sharper signatures, so that in and around
    a large group the many pairs just below the limit are told apart without
    their full sets.
    """
    limit_batches(documents.sparkSession)
    sketches = stored(_sketched(documents, words), "sketches")
    filled = sketches.where("n_shingles > 0")
    members = stored(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id")), "members")
    classes = stored(filled.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", "bands", "planes"), "classes")
    keyed = classes.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    bands = stored(keyed.join(shared, "key"), "bands")
    popular = bands.groupBy("id").agg(F.sum("members").alias("others"))
    hubs = bands.join(popular, "id").groupBy("key").agg(F.max_by("id", F.struct("others", "id")).alias("hub"))

    side = lambda n: classes.select(F.col("id").alias(n), F.col("n_shingles").alias(f"{n}_n"), F.col("planes").alias(f"{n}_p"))
    likeness = estimated_similarity(F.col("a_p"), F.col("b_p"))
    sizes = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    to_hub = bands.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    to_hub = stored(to_hub.join(side("a"), "a").join(side("b"), "b").where(sizes & (likeness >= percent / 100 - MARGIN)).select(
        "a", "b", likeness.alias("likeness")), "hubs")
    nearest = to_hub.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
    of_hubs = to_hub.join(to_hub.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a", "b")
    links = stored(_confirmed(nearest.unionByName(of_hubs).distinct(), documents, words, percent), "links")
    groups = connected_components(links)

    named = bands.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    apart = named.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = stored(named.join(apart.select("key"), "key", "left_semi"), "unconnected")
    ids = stored(rest.select("id").distinct(), "unconnected_ids")  # so that the join with the texts is planned with their size
    # one row for each document, not one for each band, meets its further minima
    rest = rest.join(stored(_more_bits(documents, ids, words).join(classes, "id"), "more_bits"), "id")
    pairs = stored(_unconnected_pairs(rest, percent), "pairs")
    if not pairs.isEmpty():
        # One link between two groups saves all their other pairs.
        best = stored(_best_pairs(pairs), "best")
        links = stored(links.unionByName(_confirmed(best, documents, words, percent)), "links")
        groups = connected_components(links)
        now = lambda x: groups.select(F.col("id").alias(x), F.col("component").alias(f"{x}_now"))
        apart = F.coalesce("a_now", "a") != F.coalesce("b_now", "b")
        pairs = stored(pairs.select("a", "b").join(best, ["a", "b"], "left_anti").join(now("a"), "a", "left").join(
            now("b"), "b", "left").where(apart).select("a", "b"), "pairs")
        if not pairs.isEmpty():
            links = links.unionByName(_confirmed(pairs, documents, words, percent))
            groups = connected_components(links)

    named = members.join(groups, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of a data folder's documents by their word pairs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=2)


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies of a kept one; those without words all stay. A doc_id may be null or repeated."""
    rows = with_row_key(documents)
    groups = near_duplicate_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(kept, ROW_KEY, "left_semi").select(*documents.columns)
