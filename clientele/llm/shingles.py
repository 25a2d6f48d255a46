"""Word shingles as 64-bit numbers, hashed per document with NumPy."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Characters of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space (bytes 0x20, 0x09-0x0D)."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that the order of results is random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; one hash of the whole sequence
    when there are fewer words; empty without words."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    end = len(hashes) - width + 1
    total = hashes[:end].copy()
    for k in range(1, width):
        total *= _STEP
        total += hashes[k:end + k]
    return scramble(total + np.uint64(width))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(rolling(word_hashes(words_of(text)), width))
