"""License notices in documents, by phrases and by similarity to known notices.

Phrases are looked for word by word.  Notices that were reworded, cut or
reordered are found by an exact set-similarity join between blocks of text
and templates: every block that holds at least a given share of a template's
distinct words is found.  Template words are ordered by their frequency in
the whole corpus, rarest first.  A block can only reach the share if it holds
one of the template's first few words, and if from there on both still have
enough words to share, so only such blocks are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Opening words of common license notices, with the label of each.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of the font software": "ofl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
# What follows the opening words in full license texts and file headers.
BODIES = {
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied": "apache",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so": "mit",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution": "bsd",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
    "merchantability or fitness for a particular purpose see the gnu general public license for more details": "gpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
}
CONTAINMENT = 0.85
# Blocks have twice this many words and start this many words apart, so a run
# of up to this many words lies in one block.  A longer template has blocks of
# twice its own length.
STRIDE = 24

_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes.maketrans(_OTHER + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_OTHER) + b"abcdefghijklmnopqrstuvwxyz")
FOUND = (
    "n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>, "
    "blocks: array<struct<label: string, first_word: bigint, containment: double>>"
)
_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "blocks"]


def notice_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_WORDS).split()


class NoticeFinder:
    """Finds blocks that contain enough of a template, given how frequent words are."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], containment: float = CONTAINMENT) -> None:
        def rarity(word: bytes) -> tuple[int, bytes]:
            return frequency.get(word, 0), word

        # By word: the templates that have it among their first words, each with the word's position.
        self.index: dict[bytes, list[tuple[int, tuple[frozenset[bytes], int, str, int]]]] = defaultdict(list)
        for notice, label in templates.items():
            stride = max(STRIDE, len(notice_words(notice.encode())))
            words = sorted(set(notice_words(notice.encode())), key=rarity)
            needed = ceil(containment * len(words) - 1e-9)
            for i, word in enumerate(words[: len(words) - needed + 1]):
                self.index[word].append((i, (frozenset(words), needed, label, stride)))
        known = sorted({w for notice in templates for w in notice_words(notice.encode())}, key=rarity)
        self.rank = {word: i for i, word in enumerate(known)}

    def alike(self, block: list[bytes], stride: int) -> set[tuple[frozenset[bytes], int, str, int]]:
        """Templates that the block can contain to the needed share, by its length and the positions of common words."""
        ordered = sorted(self.rank.keys() & block, key=self.rank.__getitem__)
        return {
            t
            for j, word in enumerate(ordered)
            for i, t in self.index.get(word, ())
            if t[3] == stride and min(len(t[0]) - i, len(ordered) - j) >= t[1]
        }

    def blocks(self, words: list[bytes], distinct: set[bytes]) -> list[tuple[str, int, float]]:
        """Label, first word and contained share of each block that reaches the threshold.

        Some notices are others with a few words more.  Where all words that a
        block shares with one template are also in another, only the template
        that shares more of them counts, or the one it fills better.
        """
        rare = distinct.intersection(self.index)
        rare = {w for w in rare if any(len(t & distinct) >= needed for _, (t, needed, *_) in self.index[w])}
        if not rare:
            return []
        spans = set()
        for i, word in enumerate(words):
            if word in rare:
                spans.update((k * t[3], t[3]) for _, t in self.index[word] for k in (i // t[3] - 1, i // t[3]) if k >= 0)
        near = defaultdict(list)
        for start, stride in spans:
            block = words[start : start + 2 * stride]
            for template, needed, label, _ in self.alike(block, stride):
                shared = template.intersection(block)
                if len(shared) >= needed:
                    near[start].append((shared, label, len(shared) / len(template)))
        found: dict[tuple[str, int], float] = {}
        for start, alike in near.items():
            for shared, label, share in alike:
                if not any(shared <= more and (len(shared), share) < (len(more), better) for more, _, better in alike):
                    found[label, start] = max(found.get((label, start), 0.0), share)
        return sorted((label, start, share) for (label, start), share in found.items())


def phrase_places(words: list[bytes], distinct: set[bytes], phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """Start and label of every place where a phrase's words stand in a row."""
    places = []
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        if distinct.issuperset(parts):
            places += [(i, label) for i, w in enumerate(words) if w == parts[0] and words[i : i + len(parts)] == parts]
    return places


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] = TEMPLATES | BODIES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with a struct column ``found``, as in ``FOUND``: phrase places and blocks like a template.

    NULL and empty texts have no words and nothing is found in them.  A column
    named ``found`` is replaced.
    """
    frequency = _word_frequency(docs, text, {w for t in templates for w in notice_words(t.encode())})

    @F.pandas_udf(f"struct<{FOUND}>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(templates, frequency)
        for batch in texts:
            found = pd.DataFrame([_scanned(t, finder, phrases) for t in batch], columns=_COLUMNS)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("found", scan(F.col(text).cast("binary")))


def _scanned(text: bytes | None, finder: NoticeFinder, phrases: dict[str, str]) -> tuple:
    words = notice_words(text)
    distinct = set(words)
    places = phrase_places(words, distinct, phrases)
    starts = [i for i, _ in places]
    blocks = [{"label": label, "first_word": start, "containment": share} for label, start, share in finder.blocks(words, distinct)]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places}), blocks


def _word_frequency(docs: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words.intersection(notice_words(text)))
        yield pd.DataFrame({"word": list(seen), "documents": list(seen.values())})

    counts = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "word binary, documents bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
