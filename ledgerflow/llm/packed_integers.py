"""Patched frame-of-reference coding of unsigned 32-bit integers, in numpy.

A list is cut into blocks of ``BLOCK`` values. A block stores its minimum and
the differences from it, packed at the width that holds ``PERCENTILE`` of them;
larger differences are exceptions, kept whole in a list behind the packed bits.

Block layout (little-endian): minimum u32, width u8, spare u8, exceptions u16;
then for every 64 values ``width`` u64 words, value i of the 64 at bit
i * width; then the exceptions' places (u8 each) and differences (u32 each).
Only the last block of a list may have fewer than ``BLOCK`` values.
"""

from __future__ import annotations

import numpy as np

BLOCK, LANES = 256, 64
PERCENTILE = 0.9
HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("spare", "u1"), ("exceptions", "<u2")])


def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(groups, 64) values of ``width`` bits as (groups, width) words."""
    words = np.zeros((width, len(values)), np.uint64)
    for lane, value in enumerate(np.ascontiguousarray(values.T, np.uint64)):
        word, shift = divmod(lane * width, 64)
        words[word] |= value << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= value >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The (groups, 64) values that ``_pack`` was given."""
    words = np.ascontiguousarray(words.T)
    out = np.zeros((LANES, words.shape[1]), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        out[lane] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            out[lane] |= words[word + 1] << np.uint64(64 - shift)
    out &= np.uint64((1 << width) - 1)
    return out.T


def pack_lists(values: np.ndarray, size: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Code each of several lists, given end to end with their sizes: the bytes, and where in them each block starts."""
    blocks = -(-size // BLOCK)
    owner = np.repeat(np.arange(len(size)), blocks)
    first = np.cumsum(size) - size
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = first[owner] + number * BLOCK
    length = np.minimum(BLOCK, first[owner] + size[owner] - start)
    place = np.arange(BLOCK)
    inside = place < length[:, None]
    at = np.minimum(start[:, None] + place, max(0, len(values) - 1))
    delta = np.where(inside, values[at], np.uint32(0xFFFFFFFF)) if len(values) else np.empty((0, BLOCK), np.uint32)
    minimum = delta.min(axis=1, initial=0xFFFFFFFF)
    delta = np.where(inside, delta - minimum[:, None], np.uint32(0))
    # padding sorts first, so the percentile is counted from the largest down
    rank = BLOCK - 1 - (length * (1 - PERCENTILE)).astype(int)
    width = _bit_length(np.sort(delta, axis=1)[np.arange(len(delta)), rank])
    outlier = _bit_length(delta) > width[:, None]
    header = np.zeros(len(owner), HEADER)
    header["minimum"], header["width"], header["exceptions"] = minimum, width, outlier.sum(axis=1)
    low = np.where(outlier, np.uint32(0), delta)
    packed: list[bytes] = [b""] * len(owner)
    for bits in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == bits)
        words = _pack(low[chosen].reshape(-1, LANES), int(bits)).reshape(len(chosen), -1)
        for i, row, groups in zip(chosen, words, -(-length[chosen] // LANES)):
            packed[i] = row[: groups * bits].tobytes()
    rows, places = np.nonzero(outlier)
    cut = np.concatenate([[0], np.cumsum(header["exceptions"], dtype=np.int64)]).tolist()
    places, whole = places.astype(np.uint8).tobytes(), delta[outlier].astype("<u4").tobytes()
    heads = header.tobytes()
    coded = [
        heads[8 * i : 8 * i + 8] + packed[i] + places[cut[i] : cut[i + 1]] + whole[4 * cut[i] : 4 * cut[i + 1]]
        for i in range(len(owner))
    ]
    edge = np.concatenate([[0], np.cumsum(blocks)]).tolist()
    lists = [coded[a:b] for a, b in zip(edge, edge[1:])]
    return [b"".join(x) for x in lists], [np.cumsum([0, *map(len, x[:-1])], dtype=np.int32)[: len(x)] for x in lists]


def unpack_lists(coded: list[bytes], starts: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """The values of all lists end to end, from their bytes, block starts and sizes."""
    joined = b"".join(coded) + bytes(8)
    raw = np.frombuffer(joined, np.uint8)
    base = np.cumsum([0, *map(len, coded)])[:-1]
    blocks = np.array([len(x) for x in starts], int)
    owner = np.repeat(np.arange(len(coded)), blocks)
    if not len(owner):
        return np.empty(0, np.uint32)
    at = np.concatenate(starts).astype(np.int64) + base[owner]
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    length = np.minimum(BLOCK, np.asarray(size)[owner] - number * BLOCK)
    header = raw[at[:, None] + np.arange(8)].copy().view(HEADER)[:, 0]
    out = np.zeros((len(owner), BLOCK), np.uint32)
    groups = -(-length // LANES)
    width = header["width"].astype(int)
    for bits in np.unique(width[width > 0]):
        for count in np.unique(groups[width == bits]):
            chosen = np.flatnonzero((width == bits) & (groups == count))
            words = raw[at[chosen, None] + 8 + np.arange(8 * bits * count)].copy().view("<u8")
            out[chosen, : count * LANES] = _unpack(words.reshape(-1, bits), int(bits)).reshape(len(chosen), -1)
    for i in np.flatnonzero(header["exceptions"]):
        n, behind = int(header["exceptions"][i]), int(at[i] + 8 + 8 * width[i] * groups[i])
        out[i, raw[behind : behind + n]] = np.frombuffer(joined, "<u4", n, behind + n)
    out += header["minimum"][:, None]
    return out[np.arange(BLOCK) < length[:, None]]
