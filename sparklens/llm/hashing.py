"""Hashes of words and word sequences, computed for whole Arrow batches.

A text's words are its longest runs of bytes of one kind, by default of bytes
other than white space. Every hash is a polynomial over the ring of 64-bit integers, so the hash of any span
comes from two running sums, and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once: by default, and where fewer pieces are worth more memory.
SLICE_BYTES, LARGE_SLICE = 1 << 19, 1 << 21

_BASE = 0x9E3779B97F4A7C15

#: Kinds of bytes: a word is a longest run of one kind other than 0.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters, digits and non-ASCII characters; all else separates.
ALPHANUMERIC = np.array([i >= 128 or chr(i).isalnum() for i in range(256)], np.uint8)
#: As before, but runs of punctuation are words too.
WITH_PUNCTUATION = np.where(ALPHANUMERIC == 1, 1, BY_SPACE * 2).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _EXACT.copy()
_LOWER[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the base and of its inverse, grown when a longer text comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
            if size > 2 * LARGE_SLICE:
                return up, down
            cls.up, cls.down = up, down
        return cls.up[:n], cls.down[:n]


def running(values: np.ndarray) -> np.ndarray:
    """Running sums for :func:`spans`, starting with 0."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _Powers.of(len(values))[0], out=out[1:])
    return out


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind ``sums``."""
    return mix((sums[end] - sums[start]) * _Powers.of(len(sums))[1][start])


@dataclass
class Slice:
    """Consecutive rows of a batch: their bytes, and each row's offsets in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order; ``bounds[i]:bounds[i + 1]`` are those of row i, ``sums`` the bytes' running sums."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole rows of about ``most`` bytes; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield Slice(lo, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo])
        lo = hi


def words(part: Slice, lower: bool = False, kinds: np.ndarray = BY_SPACE) -> Words:
    """The words of every row of a slice; ``lower`` ignores the case of A-Z."""
    kind = np.zeros(len(part.data) + 2, np.uint8)
    kind[1:-1] = kinds[part.data]
    new = kind[1:] != kind[:-1]
    new[part.offsets] = True
    start = np.flatnonzero(new[:-1] & (kind[1:-1] > 0))
    end = np.flatnonzero(new[1:] & (kind[1:-1] > 0)) + 1
    sums = running((_LOWER if lower else _EXACT)[part.data])
    bounds = np.searchsorted(start, part.offsets)
    return Words(np.repeat(np.arange(part.rows), np.diff(bounds)), start, end, spans(sums, start, end), bounds, sums)


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First position and hash of every run of n words of one text."""
    at = np.arange(max(0, len(found.hash) - n + 1))
    at = at[found.row[at] == found.row[at + n - 1]]
    return at, spans(running(found.hash), at, at + n)


def unique_by_row(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted by both."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[keep], value[keep]
