"""Vectorized word splitting and rolling hashes over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = np.uint64(0x9E3779B97F4A7C15)                     # odd, so multiplying loses nothing
SHORT = 1 << 12
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``most_bytes``.

    Yields first row, end row, the run's UTF-8 bytes and its row offsets.  Null texts are
    empty; a text longer than ``most_bytes`` forms a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _multipliers(first: int, end: int) -> np.ndarray:
    return mix(np.arange(first + 1, end + 1, dtype=np.uint64) * STEP) | np.uint64(1)


@cache
def _near_multipliers() -> np.ndarray:
    return _multipliers(0, SHORT)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``; spans ascend and do not overlap.

    Every place in a span has a random multiplier of its own.  A polynomial in one base would
    give long texts of a regular pattern equal hashes, whatever the base.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.zeros(len(values), np.int64)
    place[starts] = starts
    np.subtract(np.arange(len(values)), np.maximum.accumulate(place), out=place)
    factor = _near_multipliers()[np.minimum(place, SHORT - 1)]
    far = np.flatnonzero(place >= SHORT)
    if len(far):
        factor[far] = _multipliers(SHORT, int(place.max()) + 1)[place[far] - SHORT]
    factor *= values.astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(factor, out=total[1:])
    return mix(total[ends] - total[starts])


def run_hashes(hashes: np.ndarray, at: np.ndarray, size: int, block: int = 1 << 16) -> np.ndarray:
    """64-bit hash of the ``size`` hashes from each place in ``at``, which ascends."""
    out = np.empty(len(at), np.uint64)
    for i in range(0, len(at), block):
        part = at[i:i + block]
        out[i:i + block] = _run_hashes(hashes[part[0]:part[-1] + size], part - part[0], size)
    return out


def _run_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Runs are joined from runs of 1, 2, 4, ... hashes."""
    out, done, run, width = np.zeros(len(at), np.uint64), 0, hashes, 1
    while True:
        if size & width:
            out = mix(out * STEP + run[at + done])
            done += width
        width *= 2
        if width > size:
            return out
        run = mix(run[:-(width // 2)] * STEP + run[width // 2:])


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word number; ``apart`` marks the bytes between words."""
    inside = ~apart[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    edge[at] = inside[at]                                 # words never reach across rows
    starts = np.flatnonzero(edge)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    at = offsets[1:][offsets[1:] > 0] - 1
    last[at] = inside[at]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
