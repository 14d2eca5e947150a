"""Vectorised helpers over the bytes of a text column, for functions that run inside tasks.

An Arrow text column is one byte buffer plus offsets, so cutting it into words and hashing the
words are a few numpy passes over the buffer instead of a Python loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # texts are handled this many bytes at a time; a longer text is its own slice
U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Powers:
    """Powers of an odd number modulo 2**64, grown by doubling and kept for the process."""

    def __init__(self, base: np.uint64):
        self.base, self.table = base, np.ones(1, U64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            self.table = np.concatenate([self.table, self.table * (self.table[-1:] * self.base)])
        return self.table[:n]


POWERS, INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of texts; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; `span_hashes` reads any span's hash off them."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * POWERS(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), the same wherever the span's bytes stand."""
    return mix((prefix[ends] - prefix[starts]) * INVERSES(len(prefix))[starts])


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of member bytes; no run crosses a text's edge."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.zeros(len(member), bool)
    before[1:] = member[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(member))]
    before[inner] = False
    starts = np.flatnonzero(member & ~before)
    after = np.zeros(len(member), bool)
    after[:-1] = member[1:]
    after[inner - 1] = False
    return starts, np.flatnonzero(member & ~after) + 1


_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, index of each text's first word): runs of letters, digits and
    non-ASCII characters, with A-Z lower-cased."""
    low = lower_ascii(data)
    starts, ends = runs(_WORD[low], offsets)
    return span_hashes(prefix_hashes(low), starts, ends), np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, texts: np.ndarray, picked: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of all windows inside a text; only the picked places (0 first) count.

    `texts` holds the index of each text's first word, and the number of words at its end.
    """
    n = max(0, len(hashes) - picked[-1])
    out = np.full(n, U64(crc32(bytes(picked))))
    for place in picked:
        out = out * _BASE + hashes[place:place + n]
    counts = np.maximum(0, np.diff(texts) - picked[-1])
    inside = spread(texts[:-1], counts)
    return inside, mix(out[inside])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)
