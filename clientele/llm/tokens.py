"""Words of many texts at once, as 64-bit numbers, found with NumPy.

Texts are joined into blocks of bytes. A table of 256 flags says which bytes
belong to words; A-Z are lower-cased and all other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from .shingles import scramble

BLOCK_BYTES = 4 << 20
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG = 128  # bytes of a word from which it is hashed on its own


def byte_flags(chosen: bytes) -> np.ndarray:
    """A table of 256 flags, set for the bytes of ``chosen``."""
    flags = np.zeros(256, bool)
    flags[list(chosen)] = True
    return flags


@dataclass(frozen=True)
class Words:
    """The words of one block: ``data`` holds its lower-cased bytes, word k is ``data[starts[k]:ends[k]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text(self, first: int, n: int = 1) -> str:
        """``n`` words from ``first`` on, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first:first + n], self.ends[first:first + n])).decode("utf-8", "replace")


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Eight bytes of every word at a time. ``data`` has eight bytes of padding."""
    eights = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    length = ends - starts
    out = length.astype(np.uint64) * _STEP
    left = np.flatnonzero(length < _LONG)
    at = 0
    while len(left):
        part = eights[starts[left] + at] & _MASKS[np.minimum(length[left] - at, 8)]
        out[left] = scramble((out[left] ^ part) * _STEP)
        at += 8
        left = left[length[left] > at]
    for k in np.flatnonzero(length >= _LONG).tolist():
        out[k] = xxhash.xxh3_64_intdigest(data[starts[k]:ends[k]].tobytes())
    return out


def find_words(block: bytes, in_word: np.ndarray) -> Words:
    data = _LOWER[np.frombuffer(block + bytes(8), np.uint8)]
    inside = np.zeros(len(block) + 2, np.int8)
    inside[1:-1] = in_word[data[:-8]]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return Words(data, starts, ends, _hashes(data, starts, ends))


def cut_blocks(data: bytes, may_cut: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """(offset, block) for all of ``data``: blocks of about ``size`` bytes that end after a byte with a flag in ``may_cut``.

    A stretch without such a byte stays whole, however long it is.
    """
    start = 0
    while len(data) - start > size:
        spots = np.flatnonzero(may_cut[np.frombuffer(data, np.uint8, size, start)])
        end = start + size
        if len(spots):
            end = start + int(spots[-1]) + 1
        else:
            while end < len(data) and not may_cut[data[end - 1]]:
                end += 1
        yield start, data[start:end]
        start = end
    if start < len(data):
        yield start, data[start:]
