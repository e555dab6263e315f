"""Hashed words and shingles of whole Arrow text columns, computed with numpy inside tasks.

Words are maximal runs of characters other than space and the ASCII control
characters 0x09-0x0D, with A-Z lower-cased. UTF-8 never uses those bytes inside
a longer character, so the byte buffer of a batch is scanned as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_STEP_BACK = pow(_STEP, -1, 2**64)

SLICE_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of some rows: ``starts``/``ends`` are byte positions in ``text``,
    and the words of row i are those from ``rows[i]`` to ``rows[i + 1]``."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        size = len(self.text)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.text] * _powers(_STEP, size), out=sums[1:])
        h = (sums[self.ends] - sums[self.starts]) * _powers(_STEP_BACK, size)[self.starts]
        return mix(h + (self.ends - self.starts).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, kept for the next batch."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:size]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``slice_bytes`` (a longer text stands alone).

    Gives (first row, row after the last, bytes, byte offset of each row and the
    end). Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, side="right")) - 1)
        yield first, last, text[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def find_words(text: np.ndarray, offsets: np.ndarray, lower: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Locate the words of each row; ``lower`` maps A-Z to a-z in the bytes kept.

    ``cuts`` are byte positions before which a word ends as well.
    """
    inside = ~_SEPARATORS[text]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    for edges in (offsets[1:-1], cuts):
        if edges is not None:
            edges = edges[(edges > 0) & (edges < len(text))]
            begins[edges] = inside[edges]
            stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_LOWER[text] if lower else text, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter sequence counts as one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    h = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - size + 1 + k]
    return mix(h)


def word_bytes(found: Words, chosen: np.ndarray) -> pa.Array:
    """The bytes of the ``chosen`` words, as a binary array."""
    bounds = np.empty(2 * len(found.starts), dtype=np.int32)
    bounds[0::2], bounds[1::2] = found.starts, found.ends
    runs = pa.Array.from_buffers(pa.binary(), max(0, len(bounds) - 1), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(found.text))])
    return runs.take(pa.array(2 * np.asarray(chosen, dtype=np.int64)))
