"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # texts are hashed in slices of about this size, a longer text alone

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTE_VALUE[_SEPARATOR] = 0
_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the 64-bit finaliser of MurmurHash3), in a new array."""
    x = x ^ (x >> np.uint64(33))
    x *= _MIX_1
    x ^= x >> np.uint64(33)
    x *= _MIX_2
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[first[0] : first[-1]], first - first[0]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts together hold at most ``limit`` bytes, or one row."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one entry more than texts)."""
    raw, first = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(first), np.int64)
    space = _SEPARATOR[raw]
    starts = ~space
    opens = np.ones(len(raw), bool)
    opens[1:] = space[:-1]
    opens[first[:-1][first[:-1] < len(raw)]] = True
    starts &= opens
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(first), np.int64)
    total = np.add.reduceat(_BYTE_VALUE[raw] * _powers(_BASE, len(raw)), starts)
    hashes = mix(total * _powers(_BASE_INVERSE, len(raw))[starts])
    return hashes, np.searchsorted(starts, first)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in order, and each text's first one.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    words = np.diff(first)
    count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    offset = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(offset[-1]) - np.repeat(offset[:-1] - first[:-1], count)
    length = np.repeat(np.minimum(words, size), count)
    out = np.full(len(at), size, np.uint64) if not len(length) else length.astype(np.uint64)
    for j in range(size):
        more = length > j
        if more.all():
            out = (out + hashes[at + j]) * _BASE
        else:
            out[more] = (out[more] + hashes[at[more] + j]) * _BASE
    return mix(out), offset


