"""Hashes of words, word runs and byte strings for whole batches of texts at once.

Texts arrive as one Arrow buffer of UTF-8 bytes with offsets, and NumPy hashes
all words or all windows of a batch in a few passes. Long buffers are worked off
in pieces, so memory stays near the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, so that the arrays stay in a core's cache.
PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP: np.ndarray = _powers(_BASE, 2)
_DOWN: np.ndarray = _powers(pow(_BASE, -1, 1 << 64), 2)
#: A random number for every byte value.
_BYTES = np.random.default_rng(2).integers(0, 1 << 63, 256).astype(np.uint64)
#: Bytes of words: ASCII letters and digits, and all of multi-byte characters.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _UP, _DOWN


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(29))
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings of an Arrow column, end to end, and where each starts, with the total last. Null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash, one entry more than ``data``, and the factors that make its differences comparable."""
    up, down = _grown(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=total[1:])
    return total, down


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` bytes in a row."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    total, down = prefix_hash(data)
    return mix((total[width:] - total[:-width]) * down[:len(data) - width + 1])


def words(data: np.ndarray, offsets: np.ndarray, of: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch: hash, first byte, end, and the index of the first word of each text, with the total last.

    Words are runs of the bytes that ``of`` marks.
    """
    hashes, starts, ends = [], [], []
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    at = 0
    while at < len(data):
        to = min(len(data), at + PIECE)
        while to < len(data) and not cut[to] and of[data[to]] and of[data[to - 1]]:
            to += 1
        inside = of[data[at:to]]
        first = inside & np.r_[True, ~inside[:-1] | cut[at + 1:to]]
        last = inside & np.r_[~inside[1:] | cut[at + 1:to], True]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        total, down = prefix_hash(data[at:to])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts_ = np.concatenate(starts)
    return np.concatenate(hashes), starts_, np.concatenate(ends), np.searchsorted(starts_, offsets)


def shingles(hashes: np.ndarray, texts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and where each text's begin. A text of fewer words has one of all its words."""
    counts = np.diff(texts)
    kept = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    begins = np.r_[0, np.cumsum(kept)]
    at = np.arange(begins[-1]) + np.repeat(texts[:-1] - begins[:-1], kept)
    end = np.repeat(texts[1:], kept)
    out = np.zeros(len(at), np.uint64)
    padded = np.r_[hashes, np.zeros(size, np.uint64)]
    for j in range(size):
        out = out * np.uint64(_BASE) + np.where(at + j < end, padded[at + j], np.uint64(0))
    return mix(out), begins


def pieces(batch: pa.RecordBatch, column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``most`` bytes of text; a longer text stays whole."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most
    bounds = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(sizes)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)
