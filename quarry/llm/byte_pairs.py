"""Byte-level BPE over whole texts, merging each word in one contiguous array of boundaries and ranks.

Each distinct piece of text between spaces is split by the vocabulary's word pattern. A word holds its part boundaries and the merge rank of each adjacent
pair. The least rank is merged by deleting a boundary and refreshing the two neighbouring ranks. Words
of more than ``SHORT`` bytes take the same merges from a heap, so one endless word stays cheap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame

from quarry.llm.pieces import BLANK, PieceTable
from quarry.llm.texts import derive

#: How byte-level vocabularies of this family split a text into words.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
SHORT = 64
NEVER = 1 << 60


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself where it prints,
    else the next unused one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names, spare = {chr(b): b for b in prints}, 256
    for b in range(256):
        if b not in prints:
            names[chr(spare)] = b
            spare += 1
    return names


class BytePairs:
    """Encoder and decoder for a byte-level BPE vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            told = json.load(f)
        vocab, names = told["model"]["vocab"], byte_names()
        self.token = {i: bytes(names[c] for c in t) for t, i in vocab.items()}
        self.of_byte = [0] * 256
        for i, t in self.token.items():
            if len(t) == 1:
                self.of_byte[t[0]] = i
        self.rank, self.made = {}, []
        for n, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]):
            self.rank[vocab[a], vocab[b]] = n
            self.made.append(vocab[a + b])
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.token |= {i: t.encode() for t, i in special.items()}
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.table = [self.token.get(i, b"") for i in range(max(self.token) + 1)]

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.of_byte[b] for b in word]
        if len(parts) > SHORT:
            return self.merge_long(parts)
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            i = ranks.index(least)
            parts[i] = self.made[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, lowest rank and then leftmost first, from a heap over linked parts."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.rank.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.made[r], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := self.rank.get((parts[x], parts[y]))) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def piece(self, piece: str) -> bytes:
        """Packed ids of a piece, in which written-out special tokens stand alone."""
        ids = array("I")
        for part in self.cut.split(piece) if self.cut else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids.extend(self.merge(word.encode()))
        return ids.tobytes()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded_sha256``, the
    digest of the text decoded from these ids.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file that every worker can read. Special
    tokens written out in a text become their ids. Null texts count as empty and have no ids.
    """

    def make():
        bpe = BytePairs(vocabulary)
        table = PieceTable(lambda pieces: [bpe.piece(p) for p in pieces])

        def work(texts):
            ids = table.encode(texts)
            return ids, [len(i) // 4 for i in ids], [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids]

        return work

    return derive(docs, make, "ids binary, n_tokens long, decoded_sha256 string", (text_col,), drop)
