"""Quality rules for texts, with repetition measured on a suffix array.

Suffixes of all texts in a slice are ranked together by prefix doubling over words, so one sort serves
many texts. The common prefix of neighbours in that order gives the longest repeat at each word. Spans
of long repeats are united, and a text fails if they cover too much of it or one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm.texts import WordHashes, derive, join_hashes, utf8, word_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: A repeat counts from this many words; the limits on covered share and on one repeat's share.
REPEAT_WORDS = 8
MAX_COVERED = 0.3
MAX_LONGEST = 0.2
SYMBOLS = b"#*$%&|<>"


def longest_repeats(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that also starts elsewhere in its text.

    ``words`` are numbers of equal words and ``starts`` the texts' first words, plus the end.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end = starts[1:][doc]
    # equal words of different texts differ here, so no common prefix leaves its text
    _, number, times = np.unique(join_hashes(words, doc.astype(np.uint64)), return_inverse=True, return_counts=True)
    rank = (np.cumsum(times) - times)[number].astype(np.int32)
    levels, length = [rank], 1
    tied = np.arange(n)  # places whose rank another place shares
    while True:
        shared = np.bincount(rank, minlength=n + 1)[rank[tied]] > 1
        tied = tied[shared]
        if not len(tied):
            break
        # order the tied ones by what follows; a text's end comes before any word
        follow = np.where(tied + length < end[tied], rank[np.minimum(tied + length, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[tied]))
        at, r, f = tied[order], rank[tied][order], follow[order]
        new = np.r_[True, (r[1:] != r[:-1]) | (f[1:] != f[:-1])]
        group = np.maximum.accumulate(np.where(np.r_[True, r[1:] != r[:-1]], np.arange(len(at)), 0))
        first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        rank = rank.copy()
        rank[at] = r + first - group
        levels.append(rank)
        length *= 2
    order = np.argsort(rank)
    return neighbour_prefixes(order, levels, end)


def neighbour_prefixes(order: np.ndarray, levels: list[np.ndarray], end: np.ndarray) -> np.ndarray:
    """Per place, the longer of its common prefixes with its two neighbours in suffix order."""
    a, b = order[:-1].copy(), order[1:].copy()
    common, n = np.zeros(len(a), np.int64), len(order)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a + (1 << k) <= end[order[:-1]]) & (b + (1 << k) <= end[order[1:]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        step = same.astype(np.int64) << k
        a, b, common = a + step, b + step, common + step
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def judge_quality(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED_SHARE, repeat_words: int = REPEAT_WORDS, max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add counts for whole texts and the verdict ``kept``.

    New columns: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in three-word windows that
    occur again in the text), ``base_failed`` (under ``min_words`` words, or a larger share than
    ``max_repeated`` in such windows), ``covered_share`` (share of words in repeats of at least
    ``repeat_words`` words), ``longest_repeat`` (words) and ``kept``. A text is kept if it passes the
    base rules, at most ``max_covered`` of it is covered and no repeat exceeds ``max_longest`` of it.
    Words stand between ASCII white space. Null and empty texts have no words and fail.
    """

    def make():
        hashes = WordHashes()

        def work(column):
            texts = utf8(column)
            words, starts = word_table(texts, hashes)
            longest, n = longest_repeats(words, starts), len(words)
            again, long = np.nonzero(longest >= 3)[0], np.nonzero(longest >= repeat_words)[0]
            per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][starts])
            n_words, repeated = np.diff(starts), per_text(covered(again, np.full(len(again), 3), n))
            share = per_text(covered(long, longest[long], n)) / np.maximum(n_words, 1)
            most = np.array([longest[a:b].max(initial=0) for a, b in zip(starts[:-1], starts[1:])], np.int64)
            failed = (n_words < min_words) | (repeated > max_repeated * n_words)
            points = np.asarray(pc.fill_null(pc.utf8_length(column), 0), np.int64)
            blanks = np.array([len(t) - len(t.translate(None, b" \t\n\r\x0b\x0c")) for t in texts], np.int64)
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            kept = ~failed & (share <= max_covered) & (most <= max_longest * n_words)
            return n_words, points - blanks, symbols, [len(x) - len(set(x)) for x in lines], repeated, failed, share, most, kept

        return work

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, covered_share double, longest_repeat long, kept boolean"
    return derive(docs, make, fields, (text_col,), drop)
