"""Text columns as arrays of 64-bit word hashes, for work on whole texts inside tasks.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Arrow hands a task its texts as one buffer, so
the hashes of many documents come from a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_random = np.random.default_rng(20240101)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of consecutive documents; document i owns [first[i], first[i + 1])."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows with a few megabytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Hashes every word of a string column, with A-Z counted as a-z if ``fold_case``.

    ``starts`` and ``ends`` are byte positions in the column's joined texts.
    """
    data, bounds = utf8(texts)
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    values = FOLDED_VALUES if fold_case else BYTE_VALUES
    parts, at = [], 0
    while at < len(data):
        end = _word_free_cut(data, at + BLOCK_BYTES)
        parts.append(_hash_block(data[at:end], inner[(inner > at) & (inner < end)] - at, values, at))
        at = end
    hashes, starts, ends = (np.concatenate(x) if parts else np.zeros(0, t) for x, t in zip(
        zip(*parts) if parts else ((), (), ()), (np.uint64, np.int64, np.int64)))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def _word_free_cut(data: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that lies between words."""
    while at < len(data):
        found = np.flatnonzero(~IS_WORD[data[at:at + 4096]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def _hash_block(data, breaks, values, shift):
    inside = IS_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[breaks] = inside[breaks]
    stops[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = BLOCK_BYTES + 4096
    up, down = _powers(size if len(data) < size else 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + shift, ends + shift


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one run, no words give none."""
    size = min(size, len(hashes)) or 1
    count = len(hashes) - size + 1
    out = np.zeros(max(count, 0), np.uint64)
    for i in range(size if len(out) else 0):
        out = out * np.uint64(BASE) + hashes[i:i + count]
    return mix(out)
