"""Removing word windows that already occurred earlier in a corpus, found by level-wise doubling.

Short windows are counted first. Only places where a short window is repeated are looked at again at
twice the length, until the full window length is reached. Within each full window only its least
hashed short window is counted (equal windows choose the same one), so the first level moves a small
share of the words. Counting returns the windows that are *alone* (or first), which makes it a plain
aggregation with map-side combining: a passage copied a million times is one row per task.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import WordHashes, derive, drop_finished_shuffles, expand, utf8, window_hashes, word_table
from quarry.session import materialize


def least_of_each(h: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its leftmost least one."""
    at, span = np.arange(len(h), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        a, b = at[: max(0, len(at) - step)], at[step:]
        at = np.where(h[b] < h[a], b, a)
        span += step
    return at


class Windows:
    """The full windows of a slice of documents that are still candidates at a given level."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, window: int):
        self.words, self.window = words, window
        self.doc = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        self.first = starts[:-1]
        at = np.arange(max(0, len(words) - window + 1), dtype=np.int32)
        self.at = at[at + window <= starts[1:][self.doc[: len(at)]]]

    def spots(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each candidate, where its counted window of ``length`` words starts; all such hashes."""
        h = window_hashes(self.words, length)
        return least_of_each(h, self.window - length + 1)[self.at], h

    def marks(self, spots: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A number for a place in its document: the word's index and some bits of the window's hash."""
        return ((spots - self.first[self.doc[spots]]) << 16) | (h[spots] & np.uint64(0xFFFF)).astype(np.int64)

    def drop(self, known: pa.Array, length: int) -> None:
        """Drop the candidates whose window of ``length`` words is listed in ``known`` (per document)."""
        spots, h = self.spots(length)
        self.at = self.at[~self.listed(spots, h, known)]

    def listed(self, spots: np.ndarray, h: np.ndarray, known: pa.Array) -> np.ndarray:
        flat = np.asarray(known.flatten(), dtype=np.int64)
        sizes = np.asarray(known.value_lengths().fill_null(0), dtype=np.int64)
        of = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        return np.isin((self.doc[spots].astype(np.int64) << 46) | self.marks(spots, h), (of << 46) | flat)


def repeated_windows(docs: DataFrame, window: int = 20, base: int = 10) -> dict[int, DataFrame]:
    """Per document key, the marks of windows found alone at each shorter length and first at the full one.

    ``docs`` has the columns ``key`` (long) and ``text``. Returns a table per length, with ``key`` and
    the array column ``known_<length>``.
    """
    lengths = [base]
    while lengths[-1] < window:
        lengths.append(lengths[-1] * 2)
    if lengths[-1] != window:
        raise ValueError("window must be base times a power of two")
    known: dict[int, DataFrame] = {}
    for level, length in enumerate(lengths):
        earlier = lengths[:level]

        def make(length=length, earlier=earlier):
            hashes = WordHashes()

            def work(key, *columns):
                found = Windows(*word_table(utf8(columns[-1]), hashes), window)
                for n, listed in zip(earlier, columns):
                    found.drop(listed, n)
                spots, h = found.spots(length)
                spots = np.unique(spots)
                if length == window:  # a document's own repeats: its first one stands for them
                    order = np.lexsort((spots, h[spots], found.doc[spots]))
                    d, v = found.doc[spots][order], h[spots][order]
                    spots = spots[order][np.r_[True, (d[1:] != d[:-1]) | (v[1:] != v[:-1])][: len(order)]]
                return h[spots].view(np.int64), np.asarray(key)[found.doc[spots]], found.marks(spots, h)

            return work

        rows = with_known(docs, known).select("key", *(f"known_{n}" for n in earlier), "text")
        seen = expand(rows, make, "hash long, key long, mark long").groupBy("hash")
        if length == window:
            kept = seen.agg(F.min("key").alias("key"), F.min_by("mark", "key").alias("mark"))
        else:
            kept = seen.agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("mark").alias("mark")).where("n = 1")
        known[length] = materialize(kept.groupBy("key").agg(F.collect_list("mark").alias(f"known_{length}")))
        del rows, seen, kept
        drop_finished_shuffles(docs.sparkSession)
    return known


def with_known(docs: DataFrame, known: dict[int, DataFrame]) -> DataFrame:
    for table in known.values():
        docs = docs.join(table, "key", "left")
    return docs


def remove_repeats(docs: DataFrame, window: int = 20, base: int = 10, id_col: str = "doc_id", text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; windows are judged on
    the texts as given. Words are what stands between ASCII white space. Adds ``n_words``,
    ``n_removed``, ``kept_text`` (kept words joined by one space) and ``kept_sha256``; the other
    columns but those in ``drop`` pass through.

    Null texts count as empty. A null id counts as smaller than any other. Rows that share an id
    count as the same document: equal places in them are not earlier than each other, so exact
    copies of a row all keep their words. An empty table gives an empty result.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    known = repeated_windows(docs.select(key.alias("key"), F.col(text_col).alias("text")), window, base)
    columns = [f"known_{n}" for n in known]
    lengths = list(known)

    def make():
        hashes = WordHashes()

        def work(texts, *listed):
            texts = utf8(texts)
            words, starts = word_table(texts, hashes)
            found = Windows(words, starts, window)
            for n, marks in zip(lengths, listed):
                found.drop(marks, n)
            cover = np.zeros(len(words) + 1, np.int32)
            np.add.at(cover, found.at, 1)
            np.subtract.at(cover, found.at + window, 1)
            gone = np.cumsum(cover[:-1]) > 0
            kept = []
            for text, a, b in zip(texts, starts[:-1], starts[1:]):
                w, g = text.split(), gone[a:b]
                kept.append(b" ".join([x for x, y in zip(w, g.tolist()) if not y] if g.any() else w))
            removed = np.diff(np.r_[0, np.cumsum(gone)][starts])
            return np.diff(starts), removed, pa.array(kept, pa.binary()).cast(pa.string()), [hashlib.sha256(k).hexdigest() for k in kept]

        return work

    # the documents' own columns travel as one, so that none clashes with the working ones
    rows = with_known(docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), known).select("row.*", *columns)
    return derive(rows, make, "n_words long, n_removed long, kept_text string, kept_sha256 string", (text_col, *columns), (*columns, *drop))
