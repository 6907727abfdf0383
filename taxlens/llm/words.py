"""Words of a batch of texts as NumPy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; one longer text is worked on alone.
SLICE_BYTES = 2_000_000

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs have equal hashes wherever they lie."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray    # bytes of all texts
    texts: np.ndarray   # where each text begins in them, and the end
    first: np.ndarray
    starts: np.ndarray  # where each word begins and ends
    ends: np.ndarray
    hashes: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Words of non-null texts: runs of bytes other than blank, tab, CR, LF, VT and FF."""
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at] |= inside[at]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[at[1:] - 1] |= inside[at[1:] - 1] & (at[1:] > 0)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, at, np.searchsorted(starts, at), starts, ends, range_hashes(data, starts, ends))


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of the batches in parts of about ``size`` bytes of text, each with its texts (null as empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start)
