"""Whole texts as NumPy arrays: words, word hashes and lookups of 64-bit keys.

Words are maximal runs of bytes other than space and the ASCII controls 9 to 13. Texts are handled
as UTF-8 bytes with A-Z lower-cased; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Stands between texts; the byte 0xFF never occurs in UTF-8.
END = b"\xff"
#: Texts are joined into arrays of about this many bytes, so that work arrays stay small.
CHUNK_BYTES = 1_000_000

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32, 255]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_chunks(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a string column into runs of rows: (first row, UTF-8 texts, lower-cased by default)."""
    texts: list[bytes] = []
    first = size = 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        value = text.as_py() or b""
        value = value.lower() if lower else value
        if texts and size + len(value) > CHUNK_BYTES:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(value)
        size += len(value)
    if texts:
        yield first, texts


def join_texts(texts: list[bytes], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, with ``gap`` end marks before the first and after each.

    Returns the bytes and the position of the first end mark after each text.
    """
    mark = END * gap
    data = np.frombuffer(mark.join([b"", *texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + gap for t in texts])
    return data, ends


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word; ``data`` begins and ends with an end mark."""
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.cumsum(np.cumprod(powers, out=powers) * (data.astype(np.uint64) + np.uint64(1)))
    powers.fill(_BASE_INVERSE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return mix((sums[ends - 1] - sums[starts - 1]) * powers[starts])


def owners(positions: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """The index of the text that each position lies in."""
    return np.searchsorted(text_ends, positions, side="right")


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs (or its summed counts)."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.diff(np.r_[first, len(keys)])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


class KeyIndex:
    """Finds 64-bit keys in a fixed set, many at a time."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct unsigned 64-bit values; ``find`` returns their positions."""
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.slots = np.full((1 << bits) + 1, -1, np.int32)
        self.mask = (1 << bits) - 1
        left = np.arange(len(keys), dtype=np.int32)
        at = self._slot(self.keys[left])
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the set, or -1."""
        at = self._slot(keys)
        found = self.slots[at]
        # Position -1 holds key zero, which only an empty slot refers to.
        open_ = np.flatnonzero(self.keys[found] != keys)
        open_ = open_[found[open_] >= 0]
        while len(open_):
            at_open = (at[open_] + 1) & self.mask
            at[open_] = at_open
            got = self.slots[at_open]
            found[open_] = got
            open_ = open_[(got >= 0) & (self.keys[got] != keys[open_])]
        return found
