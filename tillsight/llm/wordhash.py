"""Vectorised word splitting and hashing of whole Arrow string columns.

Words are maximal runs of bytes other than space and tab to carriage return.
All functions work on one slice of documents at a time, so a task never holds
more than one slice of derived arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASHED_BYTES = 1 << 16  # of text at a time, as hashing needs many times its size

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE_VALUES = np.random.default_rng(20240117).integers(1, 1 << 64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive documents: byte spans, hashes, and where each document's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # documents + 1 entries


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes; a longer text stands alone."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each word, wherever it stands; a word longer than a piece of text is one."""
    hashes = np.empty(len(starts), np.uint64)
    longest = min(len(data), max(HASHED_BYTES, int((ends - starts).max(initial=0))))
    powers, inverse = _powers(_BASE, longest), _powers(_BASE_INVERSE, longest)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
        piece = data[low : ends[to - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        begins = starts[at:to] - low
        hashes[at:to] = mix((sums[ends[at:to] - low] - sums[begins]) * inverse[begins])
        at = to
    return hashes


def split_words(texts: pa.Array, is_separator: np.ndarray = IS_SPACE) -> Words:
    """Words of each text, the runs of bytes that don't separate; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~is_separator[data]
    borders = offsets[offsets < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[borders] = inside[borders]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    borders = offsets[offsets > 0]
    closes[borders] |= inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = _word_hashes(data, starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, whatever document they stand in."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)
