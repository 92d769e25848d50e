"""Toxicity by gradient-boosted trees over a few dense text features.

The features are densities of lexicon words, lexicon words close to a
second-person pronoun, capitals, punctuation and obfuscated spelling.  The
lexicon starts from a short list and is extended with the words and word
beginnings that mark toxic documents among the labelled ones, so it follows
the languages of the corpus.  Isotonic regression turns the trees' output
into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.llm.samples import labelled_sample
from ftegrid.session import stored

SEED_LEXICON = ["bastard", "clown", "disgusting", "dumb", "fool", "idiot", "idiots", "loser", "losers", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
SECOND_PERSON = ["you", "your", "yours", "yourself", "tu", "te", "toi", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "usted", "ti", "tus"]
# Digits and signs that stand for letters in disguised spelling.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

LABELLED_DOCUMENTS = 12_000
# At least this share of the sample is toxic, and as much clean, where there are so many.
LEAST_SHARE = 0.05
# The tenths of the sample in the order in which each class fills them: the trees
# (5 to 7) and the calibration (8 and 9) get the first document each.
TENTHS = (5, 8, 0, 6, 1, 2, 9, 3, 7, 4)
STEMS = (4, 5)
NEAR_CHARACTERS = 40

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CAPITALS = bytes(range(65, 91))
_SPACED = bytes.maketrans(_MARKS + b"0123456789\t\n\r\v\f", b" " * (len(_MARKS) + 15))
_DISGUISED = re.compile(rb"[A-Za-z]+[0-9@$!*]+[A-Za-z][0-9@$!*A-Za-z]*")
_SECOND_PERSON = re.compile(rf" (?:{'|'.join(SECOND_PERSON)}) ")


def _spaced(text: bytes | None) -> str:
    """The lower-case words of a text, each between spaces."""
    return f" {(text or b'').translate(_SPACED).decode('utf-8', 'replace').lower()} "


def _terms(word: str) -> list[str]:
    """What a lexicon can hold of a word: the whole of it, or its first letters."""
    return [f" {word} "] + [f" {word[:n]}" for n in STEMS if len(word) > n]


class Features:
    """Dense features of a text, given a lexicon.

    In this order: distinct lexicon terms, lexicon terms per 100 words, those
    near a second-person pronoun, share of capitals, share of punctuation,
    disguised spellings per 100 words, logarithm of the number of words.
    """

    def __init__(self, lexicon: frozenset[str]) -> None:
        self.finder = ahocorasick.Automaton()
        for term in lexicon:
            self.finder.add_word(term, len(term.rstrip()))
        self.finder.make_automaton()

    def of(self, text: bytes | None) -> list[float]:
        raw = text or b""
        words, count, size = _spaced(raw), max(1, len(raw.split())), max(1, len(raw))
        disguised = _DISGUISED.findall(raw)
        hidden = " ".join(w.decode().lower().translate(DISGUISES) for w in disguised)
        hits = [*self.finder.iter(words)]
        starts = {words.rfind(" ", 0, end) for end, _ in hits}
        uncovered = [*self.finder.iter(f" {hidden} ")] if hidden else []
        near = sum(bool(_SECOND_PERSON.search(words, max(0, i - NEAR_CHARACTERS), i + NEAR_CHARACTERS)) for i in starts)
        return [
            float(len({words[i : i + 6] for i in starts}) + len(uncovered)), 100 * (len(starts) + len(uncovered)) / count,
            100 * near / count, (size - len(raw.translate(None, _CAPITALS))) / size,
            (size - len(raw.translate(None, _MARKS))) / size, 100 * len(disguised) / count, float(np.log1p(count)),
        ]


@dataclass
class ToxicityModel:
    """The lexicon, the trees and the calibration."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1 in column ``into``; higher means that label 1 is likelier.

        NULL and empty texts score as texts without any of the features.  An
        existing column of that name is replaced.
        """
        if self.trees is None:
            return docs.withColumn(into, F.lit(0.0))
        rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
        margins = _margins(self.trees, rows.select("row", _features(rows, "text", self.lexicon)))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated")))
        columns = [F.col("row")[c].alias(c) for c in docs.columns if c != into]
        return self.calibration.transform(margins).select(*columns, score.alias(into))


def _features(docs: DataFrame, text: str, lexicon: frozenset[str]) -> Column:
    words = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = Features(words.value)
        for batch in texts:
            yield pd.Series([found.of(t) for t in batch])

    return array_to_vector(features(F.col(text).cast("binary"))).alias("features")


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Fit on at most about ``most`` labelled documents.

    Half of them extend the lexicon, three tenths train the trees and the rest
    calibrates them, so no step is judged on words it was made from.  Each
    class is spread over all three parts.  Without two documents of both
    classes every text scores 0.
    """
    sample = stored(labelled_sample(docs, labels, label, most, each=int(most * LEAST_SHARE)), "labelled")
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id", F.lit(9)), "id"))
    tenth = F.array(*map(F.lit, TENTHS))[((turn - 1) % len(TENTHS)).cast("int")]
    dealt = sample.select("id", "label").distinct().withColumn("share", tenth)
    sample = stored(sample.join(dealt, ["id", "label"]), "dealt")
    lexicon = frozenset(f" {word} " for word in SEED_LEXICON) | _marking_terms(sample.where("share < 5"))
    rows = stored(sample.where("share >= 5").select("share", "label", "weight", _features(sample, "text", lexicon)).coalesce(2), "features")
    train, rest = rows.where("share < 8").cache(), rows.where("share >= 8")
    if min(part.agg(F.countDistinct("label")).first()[0] for part in (train, rest)) < 2:
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1
    ).fit(train)
    train.unpersist()
    rest = _margins(trees, rest).select("label", "weight", "margin")
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(rest)
    return ToxicityModel(lexicon, trees, calibration)


def _marking_terms(sample: DataFrame, least: int = 3, ratio: float = 20.0) -> frozenset[str]:
    """Terms that at least ``least`` toxic documents hold, and toxic ones ``ratio`` times as often as others."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not clean:
        return frozenset()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, mark in zip(batch["text"], batch["label"], strict=True):
                words = set(_spaced(text).split())
                yield pd.DataFrame({"term": sorted({t for w in words for t in _terms(w)}), "label": mark})

    counts = sample.select("text", "label").mapInPandas(spread, "term string, label double").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    marking = counts.where((F.col("toxic") >= least) & (F.col("toxic") / toxic >= ratio * (F.col("clean") + 0.5) / clean))
    return frozenset(r["term"] for r in marking.select("term").collect())
