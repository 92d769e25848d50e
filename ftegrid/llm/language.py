"""Language identification with word pieces, summed over all ways to cut a word.

Every language has a probability for each piece of a fixed vocabulary.  The
probability of a word is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass finds it without listing them.
A text belongs to the language that makes its words likeliest.

The piece probabilities come from expectation maximisation over the words of
labelled documents.  The vocabulary itself is taken as it is.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.llm.words import terms
from ftegrid.session import stored

UNDETERMINED = "und"
# Longer runs of letters are scored in parts of this many bytes, so no probability underflows.
LONGEST = 32
# Expected occurrences that every piece is given on top of those found.
SMOOTHING = 0.01
LEAST = 1e-9
# Words that are worked on together hold about this many numbers.
CHUNK = 2_000_000


def public_pieces() -> str:
    """The multilingual vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def fit_languages(
    docs: DataFrame, vocabulary: str | None = None, most: int = 1000, rounds: int = 3,
    key: str = "doc_id", text: str = "text", lang: str = "lang",
) -> LanguageModel:
    """Learn from the documents whose ``lang`` is not NULL.

    ``vocabulary`` is a file of pieces as ranks, one per line in base64.  Of
    each language about ``most`` documents are used, chosen by their key; all,
    if there are fewer.  Documents without a letter teach nothing.  Without any
    labelled document the model knows no language and finds none.
    """
    pieces = Pieces.read(vocabulary or public_pieces())
    known = docs.where(F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel(pieces, [], np.zeros(0), np.zeros((pieces.size, 0)))
    numbers = known.sparkSession.createDataFrame(
        [(name, i, min(1_000_000, 1_000_000 * most // sizes[name] + 1)) for i, name in enumerate(names)], "lang string, number int, share int"
    )
    drawn = F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1_000_000)) < F.col("share")
    sample = known.join(F.broadcast(numbers), "lang").where(drawn)
    words = stored(_word_counts(sample), "words")

    chances = np.full((pieces.size, len(names)), 1 / pieces.size)
    for _ in range(rounds):
        expected = np.zeros_like(chances)
        for row in _expected(words, pieces, chances).collect():
            expected[row["piece"], row["number"]] = row["n"]
        chances = np.maximum((expected + SMOOTHING) / (expected.sum(axis=0) + SMOOTHING * pieces.size), LEAST)
    prior = np.array([sizes[name] for name in names], float)
    return LanguageModel(pieces, names, np.log(prior / prior.sum()), chances)


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, pieces: Pieces, names: list[str], prior: np.ndarray, chances: np.ndarray):
        self.pieces, self.names, self.prior, self.chances = pieces, names, prior, chances

    def predict(self, docs: DataFrame, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
        """``docs`` with the likeliest language of every whole text, and the probability the model gives it.

        A text that is NULL or has no letter is ``und`` with score 1.  So is every
        text, with score 0, if the model knows no language.  Columns of ``docs``
        with the names of the results are replaced.
        """

        def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                yield pd.DataFrame(self.judge(batch), columns=["lang", "score"])

        judged = F.pandas_udf(judge, "lang string, score double")(F.col(text))
        return docs.withColumn("_judged", judged).withColumns({into: F.col("_judged.lang"), score: F.col("_judged.score")}).drop("_judged")

    def judge(self, texts: pd.Series) -> list[tuple[str, float]]:
        """Language and score of each text.  Every distinct word is scored once for all texts."""
        index: dict[bytes, int] = {}
        found = [np.array([index.setdefault(w, len(index)) for w in letter_runs(t)], np.int64) for t in texts]
        if not self.names:
            return [(UNDETERMINED, 0.0 if len(f) else 1.0) for f in found]
        likely = self.pieces.log_likelihood(list(index), self.chances)
        out = []
        for words in found:
            if not len(words):
                out.append((UNDETERMINED, 1.0))
                continue
            total = self.prior + likely[words].sum(axis=0)
            best = int(total.argmax())
            out.append((self.names[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def letter_runs(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, each with a blank in front; none if there is no letter at all."""
    if not text or not any(map(str.isalpha, text)):
        return []
    runs = [b" " + t for t in terms(text.lower().encode())]
    return [part for run in runs for part in ([run] if len(run) <= LONGEST else _parts(run))]


def _parts(run: bytes) -> list[bytes]:
    return [run[i : i + LONGEST] for i in range(0, len(run), LONGEST)]


class Pieces:
    """A vocabulary that finds all its pieces in many words at once, by rolling hashes of their bytes."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[bytes]):
        every = sorted({p for p in pieces if 0 < len(p) <= LONGEST} | {bytes([i]) for i in range(256)})
        self.size = len(every)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted(set(map(len, every))):
            ids = np.array([i for i, p in enumerate(every) if len(p) == length])
            hashes = np.zeros(len(ids), np.uint64)
            for column in np.array([list(every[i]) for i in ids], np.uint64).T:
                hashes = hashes * self.BASE + column + np.uint64(1)
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], ids[order]

    @classmethod
    def read(cls, path: str) -> Pieces:
        with open(path, "rb") as lines:
            return cls([b64decode(line.split()[0]) for line in lines if line.strip()])

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, the words and the piece found there, by rising start.  ``words`` come longest first."""
        lengths = np.array([len(w) for w in words])
        letters = np.array(words, f"S{lengths[0]}").view(np.uint8).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
        reach = [int((lengths >= end).sum()) for end in range(lengths[0] + 1)]
        for start in range(lengths[0]):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(start + 1, lengths[0] + 1):
                hashes = hashes[: reach[end]] * self.BASE + letters[end - 1, : reach[end]]
                if end - start in self.by_length:
                    known, ids = self.by_length[end - start]
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    hit = np.flatnonzero(known[at] == hashes)
                    if len(hit):
                        yield start, end, hit, ids[at[hit]]

    def log_likelihood(self, words: list[bytes], chances: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language, summed over all ways to cut it."""
        out = np.empty((len(words), chances.shape[1]))
        for chosen in _chunks(words, chances.shape[1]):
            part = [words[i] for i in chosen]
            ahead = _forward(self.matches(part), part, lambda rows, ids: chances[ids], chances.shape[1])
            out[chosen] = np.log(ahead[[len(w) for w in part], np.arange(len(part))])
        return out

    def expected(self, words: list[bytes], numbers: np.ndarray, times: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words of each language, over all ways to cut them."""
        total = np.zeros(chances.size)
        for chosen in _chunks(words, 1):
            part, lang, n = [words[i] for i in chosen], numbers[chosen], times[chosen]
            found = list(self.matches(part))
            ahead = _forward(found, part, lambda rows, ids, lang=lang: chances[ids, lang[rows]][:, None], 1)[:, :, 0]
            ends, rest = np.array([len(w) for w in part]), np.zeros_like(ahead)
            rest[ends, np.arange(len(part))] = n / ahead[ends, np.arange(len(part))]
            for start, end, rows, ids in reversed(found):
                after = chances[ids, lang[rows]] * rest[end, rows]
                rest[start, rows] += after
                np.add.at(total, ids * chances.shape[1] + lang[rows], ahead[start, rows] * after)
        return total.reshape(chances.shape)


def _chunks(words: list[bytes], languages: int) -> Iterator[np.ndarray]:
    """Positions of the words, longest first, in parts of bounded size."""
    order = np.argsort([-len(w) for w in words], kind="stable")
    step = max(1, CHUNK // ((LONGEST + 1) * languages))
    for start in range(0, len(words), step):
        yield order[start : start + step]


def _forward(matches, words: list[bytes], chance, languages: int) -> np.ndarray:
    """At each position, the probability of the bytes before it: position by word by language."""
    ahead = np.zeros((len(words[0]) + 1, len(words), languages))
    ahead[0] = 1
    for start, end, rows, ids in matches:
        ahead[end, rows] += ahead[start, rows] * chance(rows, ids)
    return ahead


def _word_counts(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, texts in batch.groupby("number")["text"]:
                words = Counter(w for t in texts for w in letter_runs(t))
                yield pd.DataFrame({"number": number, "word": list(words), "n": list(words.values())})

    parts = sample.select("number", "text").mapInPandas(count, "number int, word binary, n bigint")
    return parts.groupBy("number", "word").agg(F.sum("n").alias("n"))


def _expected(words: DataFrame, pieces: Pieces, chances: np.ndarray) -> DataFrame:
    """Expected pieces per language: at most one row for each piece of the vocabulary and language."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(chances)
        for batch in batches:
            total += pieces.expected(batch["word"].tolist(), batch["number"].to_numpy(), batch["n"].to_numpy(), chances)
        piece, number = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "number": number, "n": total[piece, number]})

    return words.mapInPandas(expect, "piece int, number int, n double").groupBy("piece", "number").agg(F.sum("n").alias("n"))
