"""Find and hash the words of whole Arrow text columns at once.

The functions work on the UTF-8 bytes of a batch with numpy, so that no Python
object is made for a word.  A word is a run of bytes that are not separators;
every non-ASCII character counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_701).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: row of the text, first byte, byte after the last, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; NULL reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers, _inverse_powers = (
            np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
            for base in (_BASE, inverse)
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; equal values stay equal."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False
) -> Iterator[Words]:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, some whole texts at a time.

    ``fold_case`` hashes A-Z as a-z.
    """
    values = _BYTE_VALUES[_FOLDED] if fold_case else _BYTE_VALUES
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        at = int(offsets[first])
        part = data[at : int(offsets[last])]
        size = len(part)
        _grow_powers(size + 1)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = ~separators[part]
        borders = inside[1:] != inside[:-1]
        edges = np.flatnonzero(borders)
        # Two texts may touch without a separator: both an end and a start lie there.
        joints = np.unique(offsets[first + 1 : last] - at)
        joints = joints[(joints > 0) & (joints < size)]
        joints = joints[inside[joints] & inside[joints + 1]]
        edges = np.sort(np.concatenate([edges, joints, joints]))
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[part] * _powers[:size], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _inverse_powers[start])
        row = np.searchsorted(offsets[first : last + 1] - at, start, "right") - 1 + first
        yield Words(row, start + at, end + at, hashes)
        first = last


def all_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False
) -> Words:
    """The words of all texts together."""
    parts = list(find_words(data, offsets, separators, fold_case))
    if not parts:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, np.zeros(0, np.uint64))
    return Words(
        *(np.concatenate([getattr(p, name) for p in parts]) for name in ("row", "start", "end", "hash"))
    )


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by its first position."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    block, width, done = hashes, 1, 0
    while True:
        if length & width:
            total = total * np.uint64(pow(_BASE, width, 1 << 64)) + block[done : done + count]
            done += width
        if width * 2 > length:
            return mix(total)
        block = block[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + block[width:]
        width *= 2
