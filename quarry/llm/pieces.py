"""Token ids of whole texts, encoding each distinct piece between spaces only once.

In the vocabularies used here no token crosses from a non-blank character to a blank one. So a piece
that starts at such a place (with its leading blanks) has the same ids in every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as vocabulary files mean it (the Unicode property), for use inside a character class.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(rf"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
ENDS_BLANK = re.compile(rf"[{BLANK}]\Z")

#: A single line break between words. It is written as a space and ``LINE``, a code point that is no
#: character, so that the word behind it becomes a piece of its own.
BREAK = re.compile(rf"\n(?<=[^{BLANK}]\n)(?=[^{BLANK}])")
LINE = "\uffff"

#: A word with ASCII signs behind it. No token holds both, so the word can be encoded by itself. (The
#: dotted capital I is left out: in lower case it ends in a mark, which counts as a sign.)
SIGNED = re.compile("(" + LINE + r"?\w*[^\W\d_İ])([!-&(-/:-@\[-`{-~]+)")


def with_blank(piece: str) -> str:
    return "\n" + piece[1:] if piece[:1] == LINE else " " + piece


class PieceTable:
    """A bounded table of the ids of pieces, filled by ``encode_new`` (texts to packed ids) and, for
    pieces that start with a blank and don't end in one, by ``encode_words``.

    Its keys lack the leading space; those of words behind a line break start with ``LINE``. Pieces move to ``older`` when ``LIMIT`` newer ones have come, and
    are forgotten at the next turn unless they were met again. A piece that ends in a blank depends on
    what follows and is kept as None.
    """

    LIMIT = 300_000

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.encode_new = encode_new
        self.encode_words = encode_words or encode_new
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.signs: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        known, older = self.known, self.older
        new, signed = {}, []
        for p in pieces:
            if p in known:
                continue
            if p in older:
                known[p] = older[p]
            elif p.isalpha():
                new[p] = None
            elif p[:1] == LINE and p[1:].isalpha():
                new[p] = None
            elif not p or ENDS_BLANK.search(p):
                known[p] = None
            elif m := SIGNED.fullmatch(p):
                signed.append((p, *m.groups()))
            else:
                new[p] = None
        new.update((w, None) for _, w, _ in signed if w not in known)
        known.update(zip(new, self.encode_words(list(map(with_blank, new)))))
        for p, word, signs in signed:
            if signs not in self.signs:
                if len(self.signs) > 50_000:
                    self.signs.clear()
                self.signs[signs] = self.encode_new([signs])[0]
            known[p] = known[word] + self.signs[signs]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers; a null text is empty.

        Arrow splits the texts, numbers their distinct pieces and joins the ids, so Python handles each
        distinct piece once.
        """
        if len(self.known) > self.LIMIT:
            self.older, self.known = self.known, {}
        texts = [t or "" for t in texts.to_pylist()]
        cut = pc.split_pattern(pa.array([BREAK.sub(" " + LINE, t) for t in texts], pa.string()), " ")
        ends = np.cumsum(np.asarray(cut.value_lengths(), dtype=np.int64))
        starts, flat = np.r_[0, ends][:-1], cut.flatten()
        inner = np.ones(len(flat), bool)
        inner[starts] = False
        rest = flat.filter(pa.array(inner)).dictionary_encode()
        pieces, firsts = rest.dictionary.to_numpy(zero_copy_only=False).tolist(), flat.take(pa.array(starts)).to_pylist()
        self.learn(pieces)
        ids = [self.known[p] for p in pieces] + self.encode_new(firsts)
        at = np.empty(len(flat), np.int64)
        at[inner], at[starts] = np.asarray(rest.indices), np.arange(len(pieces), len(ids))
        for i in (ends - 1)[ends - 1 > starts].tolist():  # nothing follows the last piece, so its blanks are its own
            if ids[at[i]] is None and pieces[at[i]]:
                ids.append(self.encode_new([with_blank(pieces[at[i]])])[0])
                at[i] = len(ids) - 1
        found = pa.array(ids, pa.binary()).take(pa.array(at))
        out = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), found), b"").to_pylist()
        for i, (text, first) in enumerate(zip(texts, firsts)):
            if out[i] is None or LINE in text or ends[i] - starts[i] > 1 and ENDS_BLANK.search(first):  # blanks before a space
                out[i] = b"".join(self.encode_new(PIECES.findall(text)))
        return out


@lru_cache(maxsize=1)
def library_table(path: str) -> PieceTable:
    """Ids by the ``tokenizers`` library for the vocabulary file ``path``, without added special tokens.

    A Python worker keeps its table for the tasks that follow.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    ids_of = library.get_vocab(with_added_tokens=False)
    ending = [i for t, i in ids_of.items() if t.endswith("</w>")]  # ids that end a word, in vocabularies that have such
    bounds = np.zeros(library.get_vocab_size(with_added_tokens=True), bool)
    bounds[ending or [i for t, i in ids_of.items() if t.startswith("\u0120") or t == "\u010a"]] = True  # else ids that start with a space, and the line break

    def encode(pieces: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(pieces), 5_000):
            found += [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(pieces[at : at + 5_000], add_special_tokens=False)]
        return found

    def encode_words(words: list[str]) -> list[bytes]:
        """Words of letters alone go in one call for many, which costs half as much as an entry for each."""
        plain = [w for w in words if w[1:].isalpha()]
        found = dict.fromkeys(words)
        for at in range(0, len(plain), 1_000):
            some = plain[at : at + 1_000]
            ids = np.array(library.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(bounds[ids])
            if len(cuts) == len(some):  # else a letter became a letter and a mark in lower case
                raw, cuts = ids.tobytes(), [0, *(4 * (cuts + 1) if ending else 4 * cuts[1:]).tolist(), 4 * len(ids)]
                found.update(zip(some, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))
        rest = [w for w, ids in found.items() if ids is None]
        found.update(zip(rest, encode(rest)))
        return [found[w] for w in words]

    return PieceTable(encode, encode_words)
