"""Word shingles of whole texts as 64-bit hashes, and MinHash signatures of shingle sets."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.random.RandomState(7).randint(1, 2**63 - 1, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle has one shingle, its whole word sequence; a text
    without words, or NULL, has none.
    """
    tokens = (text or b"").translate(_LOWER).split()
    hashed = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if not tokens:
        return hashed
    size = min(words, len(tokens))
    count = len(tokens) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += hashed[i : i + count] * _MIX[i]
    return np.unique(mixed)


def minhash(hashes: np.ndarray, multipliers: np.ndarray, block: int = 4096) -> np.ndarray:
    """The smallest 32-bit value of the set under each multiply-shift hash function."""
    lowest = np.full(len(multipliers), 2**32 - 1, np.uint64)
    for start in range(0, len(hashes), block):
        values = (hashes[start : start + block, None] * multipliers) >> np.uint64(32)
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest.astype(np.uint32)


def hash_functions(count: int, seed: int = 11) -> np.ndarray:
    """``count`` odd 64-bit multipliers."""
    return np.random.RandomState(seed).randint(1, 2**63 - 1, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for two sorted distinct hash arrays."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
