"""Licence texts in documents, found by a positional index of their rarest words.

Each template is indexed under its words of highest inverse document frequency in the texts. A
document looks up those of its words that the index holds, rarest first. Each occurrence proposes the
place where the template would begin. Places that two rare words agree on are checked against the
whole key phrase, word by word.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import derive, expand, utf8

#: Phrases that every template's label rests on.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening or operative phrases of well-known public licences, and the short notices that name them.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "free and unencumbered software released into the public domain": "unlicense",
    "distributed under the boost software license": "bsl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "spdx license identifier": "spdx",
    "mit license": "mit",
    "mit licence": "mit",
    "apache license 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0",
    "bsd license": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "boost software license": "bsl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "gnu gpl": "gpl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
}
#: A-Z to lower case; ASCII other than letters and digits to spaces.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class RareWords:
    """The index: for a word, the templates it stands for and its place in them.

    ``found`` has the number of texts that hold a word, and ``texts`` the number of all."""

    def __init__(self, phrases: dict[str, str], found: dict[bytes, int], texts: int):
        self.templates = [(tuple(p.encode().split()), label) for p, label in phrases.items()]
        self.idf = {w: math.log((2 + texts) / (1 + found.get(w, 0))) for words, _ in self.templates for w in words}
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for t, (words, _) in enumerate(self.templates):
            for w in sorted(set(words), key=lambda w: (-self.idf[w], w))[:2]:
                for at, x in enumerate(words):
                    if x == w:
                        self.postings.setdefault(w, []).append((t, at))

    def places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """(template, first word) wherever a template's phrase stands."""
        index = self.postings
        hits = [(i, w) for i, w in enumerate(words) if w in index]
        hits.sort(key=lambda h: -self.idf[h[1]])
        agreed: dict[tuple[int, int], set[bytes]] = {}
        for i, w in hits:
            for t, at in index[w]:
                agreed.setdefault((t, i - at), set()).add(w)
        return sorted((t, at) for (t, at), by in agreed.items() if at >= 0 and len(by) >= min(2, len(set(self.templates[t][0]))) and tuple(words[at : at + len(self.templates[t][0])]) == self.templates[t][0])


def count_texts(docs: DataFrame, words: set[bytes], text_col: str = "text") -> tuple[dict[bytes, int], int]:
    """How many texts hold each of ``words``, and how many texts there are."""

    def make():
        def work(texts):
            found = Counter(w for t in utf8(texts) for w in words.intersection(t.translate(FOLD).split()))
            return [None, *found], [len(texts), *found.values()]

        return work

    counts = expand(docs.select(text_col), make, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    found = {r.word and bytes(r.word): r.texts for r in counts}
    return found, found.pop(None, 0)


def scan_licenses(docs: DataFrame, base: dict[str, str] | None = None, templates: dict[str, str] | None = None, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the licence phrases found in whole texts.

    ``base`` and ``templates`` map phrases (lower case, words separated by a space) to labels. Words
    are runs of ASCII letters and digits and of other characters beyond ASCII. New columns: ``n_base``
    (places of base phrases), ``first_word`` and ``last_word`` (first and last word index where one
    starts, else null), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined), ``score``
    (share of the document's indexed words, weighted by rarity, that lie in a phrase found) and
    ``n_words``. Null texts count as empty; overlapping phrases all count. The texts are read once
    beforehand, to count how many hold each word of the phrases.
    """
    base = BASE if base is None else base
    phrases = base | (TEMPLATES if templates is None else templates)
    n_base = len(base)
    found, texts = count_texts(docs, {w for p in phrases for w in p.encode().split()}, text_col)

    def make():
        index = RareWords(phrases, found, texts)

        def one(text):
            words = text.translate(FOLD).split()
            found = index.places(words)
            if not found:
                return len(words), 0, None, None, "", "", 0.0
            own = [at for t, at in found if t < n_base]
            covered = {i for t, at in found for i in range(at, at + len(index.templates[t][0]))}
            weight = [(i in covered, index.idf[w]) for i, w in enumerate(words) if w in index.postings]
            score = sum(x for c, x in weight if c) / sum(x for _, x in weight)
            label = lambda some: ",".join(sorted({index.templates[t][1] for t in some}))
            return len(words), len(own), min(own, default=None), max(own, default=None), label(t for t, _ in found if t < n_base), label(t for t, _ in found), min(1.0, score)

        return lambda texts: list(zip(*map(one, utf8(texts)))) or [[]] * 7

    return derive(docs, make, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", (text_col,), drop)
