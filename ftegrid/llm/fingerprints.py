"""Document fingerprints by one-permutation MinHash.

The shingles of a text are hashed once.  The hash picks a bin, and each bin
keeps its smallest value.  An empty bin copies the value of another bin that
a hash function of the bin's number chooses.  The fingerprint stores the low
byte of every bin, written in hexadecimal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
import pandas as pd

from ftegrid.llm.shingles import shingle_hashes

BINS = 128
_LOW_BITS = 8
_ORDER = np.random.RandomState(17)
# For every bin, the bins it asks for a value in turn, itself first.
_DONORS = np.stack([np.arange(BINS)] + [_ORDER.randint(0, BINS, BINS) for _ in range(64)], axis=1)


def fingerprint(text: bytes | None) -> str:
    """The fingerprint of a UTF-8 text; empty for NULL and for a text without words."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    lowest = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, bins, hashes & np.uint64(2**57 - 1))
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    donor = filled[_DONORS].argmax(axis=1)
    source = _DONORS[np.arange(BINS), donor]
    # A bin that finds no donor, as in texts of very few shingles, takes the next filled one.
    lost = ~filled[source]
    places = np.flatnonzero(filled)
    source[lost] = places[np.searchsorted(places, source[lost]) % len(places)]
    values = lowest[source] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _LOW_BITS)
    return values.astype(np.uint8).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated Jaccard similarity (0 to 1) of two texts from their fingerprints.

    Low bytes agree by chance once in 256 times; the estimate corrects for
    that.  Two texts without words are alike, one with words and one without
    are not.
    """
    if not one or not other:
        return float(one == other)
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    chance = 2.0**-_LOW_BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


def fingerprint_column(text: Column) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return of(text.cast("binary"))
