"""Hashes of all words of a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = np.uint64(0x5851F42D4C957F2D)
SLICE_BYTES = 6 << 20


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text in turn, then END; and the number of tokens of each text.

    Words are runs of bytes other than white space, with A-Z taken as a-z. A null text has END alone.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    value = np.arange(256, dtype=np.uint64)
    value[65:91] += np.uint64(32)
    value += np.uint64(1)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    at = np.flatnonzero(inside)
    start = np.flatnonzero(begins[at])
    words = np.zeros(0, np.uint64)
    if len(start):
        length = np.diff(np.r_[start, len(at)])
        place = np.arange(len(at)) - np.repeat(start, length)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(length.max() - 1, 0x100000001B3, np.uint64)], dtype=np.uint64)
        words = np.add.reduceat(value[data[at]] * powers[place], start)
        words ^= words >> np.uint64(32)
        words *= np.uint64(0xD6E8FEB86659FD93)
        words ^= words >> np.uint64(32)
    before = np.searchsorted(at[start], offsets) if len(start) else np.zeros(len(offsets), np.int64)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(before))] = words
    return out, np.diff(before) + 1


def slices(batches: Iterator[pa.RecordBatch], size_limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size_limit`` bytes of text, or one longer text."""
    for b in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(b):
            upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + size_limit, side="right")))
            yield b.slice(at, upto - at)
            at = upto
