"""Document fingerprints: bottom-k sketches of word shingle hashes, as array columns.

A sketch holds the ``SKETCH`` smallest distinct hashes of a text's shingles.
Sketches of parts merge to the sketch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH = 128
SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, size: int = SKETCH, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text's runs of ``words`` lower-case words.

    A text with fewer words has one shingle, its whole sequence; a null text
    or one without words has an empty sketch.
    """

    def shingles(w: Column) -> Column:
        one = lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(words)])
        return F.when(F.size(w) >= words, F.transform(F.sequence(F.lit(0), F.size(w) - words), one)).when(
            F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return _smallest(F.array_distinct(_bound(found, shingles)), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH) -> Column:
    """The sketch of the texts of both sketches together."""
    return _smallest(F.array_union(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Shared over all distinct shingles of two texts, estimated; exact if both have fewer than ``size``. Two empty texts: 1."""
    whole = (F.size(a) < size) & (F.size(b) < size)
    union = F.array_union(a, b)
    seen = F.when(whole, union).otherwise(_smallest(union, size))
    shared = F.size(F.array_intersect(F.array_intersect(a, b), seen))
    return F.coalesce(F.try_divide(shared, F.size(seen)).cast("double"), F.lit(1.0))


def distinct_shingles(a: Column, size: int = SKETCH) -> Column:
    """Number of distinct shingles, estimated from the largest hash kept; exact below ``size``."""
    largest = F.element_at(a, -1).cast("double") / F.lit(float(1 << 64)) + F.lit(0.5)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(size - 1.0) / largest)


def containment(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Share of the first text's distinct shingles that the second has too, estimated. An empty first text: 1."""
    likeness = resemblance(a, b, size)
    shared = likeness / (1 + likeness) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.coalesce(F.least(F.lit(1.0), F.try_divide(shared, distinct_shingles(a, size))), F.lit(1.0))


def as_text(a: Column) -> Column:
    """A sketch as 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
