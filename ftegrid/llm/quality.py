"""Text quality by a linear support vector machine on Naive Bayes features.

A text is described by which n-grams occur in it: its words, and runs of one
to three word shapes (``Xx``, ``x.``, ``9``, ``|``, or ``=`` for a word that
repeats the one before).  Each n-gram is scaled by the log ratio of its
counts in the two classes.  A linear model with hinge loss is fitted to the
scaled features by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ftegrid.llm.samples import labelled_sample

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
# The fit holds the n-grams of this many documents in the driver's memory.
LABELLED_DOCUMENTS = 8_000

# Lower-case and non-ASCII letters become x, capitals X, digits 9; marks stay.
_CLASSES = bytes(
    ord("x") if chr(b).islower() or b > 127 else ord("X") if chr(b).isupper() else ord("9") if chr(b).isdigit() else b
    for b in range(256)
)
_RUN = re.compile(rb"(.)\1{2,}")
_REPEATED = np.uint64(xxh3_64_intdigest(b"="))
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class NGrams:
    """Turns texts into distinct n-gram slots."""

    def __init__(self) -> None:
        self.shapes: dict[bytes, int] = {}

    def _shape(self, classes: bytes) -> int:
        """Hash of a word's character classes, with long runs shortened."""
        if len(self.shapes) > 100_000:
            self.shapes.clear()
        return self.shapes.setdefault(classes, xxh3_64_intdigest(_RUN.sub(rb"\1\1", classes)[:12]))

    def slots(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        shapes = (text or b"").translate(_CLASSES).split()
        get, known = self.shapes.get, self._shape
        word = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shape = np.fromiter((get(s) or known(s) for s in shapes), np.uint64, len(words))
        shape[1:][word[1:] == word[:-1]] = _REPEATED
        grams = [word * _MIX[2], shape * _MIX[0]]
        if len(words) > 1:
            grams.append(shape[:-1] * _MIX[0] + shape[1:] * _MIX[1])
        if len(words) > 2:
            grams.append(grams[-1][:-1] + shape[2:] * _MIX[2])
        return np.unique((np.concatenate(grams) * _MIX[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int32))


@dataclass
class QualityModel:
    """Weights per n-gram slot, class ratios included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1 in column ``into``; higher means that label 1 is likelier.

        NULL and empty texts have no n-grams and get the score of the intercept.
        An existing column of that name is replaced.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            grams = NGrams()
            for batch in texts:
                margins = np.array([weights.value[grams.slots(t)].sum() + intercept for t in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-2 * np.clip(margins, -300, 300))))

        return docs.withColumn(into, scored(F.col(text).cast("binary")))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Fit on at most about ``most`` labelled documents.

    With labels of one class only, or none, every text gets that class's side
    (or 0.5).
    """

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = NGrams()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "slots": [seen.slots(t).tobytes() for t in batch["text"]]})

    rows = labelled_sample(docs, labels, label, most).mapInPandas(grams, "id bigint, label double, slots binary").toPandas()
    rows = rows.sort_values(["id", "label"])
    features = [np.frombuffer(s, np.int32) for s in rows["slots"]]
    return _fit(features, rows["label"].to_numpy() * 2 - 1)


def _fit(features: list[np.ndarray], sides: np.ndarray, smoothing: float = 1.0, least: int = 3) -> QualityModel:
    if len(set(sides)) < 2:
        return QualityModel(np.zeros(SLOTS), float(sides[0]) if len(sides) else 0.0)
    of_class = {s: sum((np.bincount(f, minlength=SLOTS) for f, y in zip(features, sides, strict=True) if y == s), np.zeros(SLOTS)) for s in (1, -1)}
    rates = {s: (c + smoothing) / (c.sum() + smoothing * SLOTS) for s, c in of_class.items()}
    ratio = np.log(rates[1] / rates[-1])
    ratio[of_class[1] + of_class[-1] < least] = 0
    weights, intercept = _dual_descent(features, sides, ratio)
    return QualityModel(weights * ratio, intercept)


def _dual_descent(features: list[np.ndarray], sides: np.ndarray, ratio: np.ndarray, cost: float = 0.1, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + cost * hinge losses, one dual variable at a time; the last weight is the intercept."""
    weights, intercept = np.zeros(len(ratio)), 0.0
    dual = np.zeros(len(sides))
    values = [ratio[f] for f in features]
    norms = np.array([v @ v + 1 for v in values])
    order = np.random.RandomState(3)
    for _ in range(epochs):
        for i in order.permutation(len(sides)):
            slack = 1 - sides[i] * (weights[features[i]] @ values[i] + intercept)
            step = min(max(dual[i] + slack / norms[i], 0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[features[i]] += step * sides[i] * values[i]
                intercept += step * sides[i]
    return weights, intercept
