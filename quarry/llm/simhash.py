"""Near-duplicate documents by 64-bit SimHash, with candidates found through the binary Golay code.

The perfect (23, 12) Golay code has exactly one codeword within three bits of any 23-bit word. Two
words that differ in one bit either share that codeword, or one's codeword lies four bits from the
other. So a word looked up under its own codeword and those four bits away (six at most) meets every
neighbour stored under its own one. A fingerprint is cut into segments of 23, 23 and 18 bits. Of up
to three differing bits, at least two segments get one or none, so a pair of segments makes a 24-bit
key, under which each fingerprint is stored three times.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.texts import derive, expand, utf8
from quarry.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
MAX_BITS = 3


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends, hashed = ends[min(shingle, len(words)) - 1 :].tolist(), xxhash.xxh64_intdigest
    h = np.fromiter((hashed(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 15):
        ones += np.unpackbits(h[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fp`` (long), the SimHash of each text: lower-cased A-Z, words between ASCII white space,
    XXH64 (seed 42) of ``shingle`` words joined by a space, a bit set if set in over half of them.
    Null and blank texts get 0; a text of fewer words is one shingle."""

    def make():
        return lambda texts: (np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64),)

    return derive(docs, make, "fp long", (text_col,), drop)


class Golay:
    """Numbers the nearest codewords of 23-bit words."""

    def __init__(self):
        syndromes = [1 << i for i in range(11)]
        for _ in range(12):
            x = syndromes[-1] << 1
            syndromes.append(x ^ GENERATOR if x >> 11 else x)
        self.bits = np.array(syndromes, np.int64)
        self.error = np.zeros(2048, np.int64)
        for n in range(4):
            for places in combinations(range(23), n):
                s = 0
                for i in places:
                    s ^= syndromes[i]
                self.error[s] = sum(1 << i for i in places)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """The 12 message bits of the codeword nearest to each word."""
        s = np.zeros_like(words)
        for i, b in enumerate(self.bits):
            s ^= ((words >> i) & 1) * b
        return (words ^ self.error[s]) >> 11

    def around(self, words: np.ndarray, width: int) -> np.ndarray:
        """A row per word: its nearest codeword and those of all words one bit away; repeats are -1."""
        near = np.stack([self.nearest(words)] + [self.nearest(words ^ (1 << i)) for i in range(width)], axis=1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near.sort(axis=1)
        return near[:, -6:]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in ``max_bits`` bits or fewer."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")

    def make(wide: bool):
        def build():
            code = Golay()

            def work(fp):
                fp = np.asarray(fp)
                cut = [(fp >> at) & ((1 << width) - 1) for at, width in SEGMENTS]
                near = [code.around(c, w) if wide else code.nearest(c)[:, None] for c, (_, w) in zip(cut, SEGMENTS)]
                keys, owners = [], []
                for n, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                    a, b = near[i][:, :, None], near[j][:, None, :]
                    there = (a >= 0) & (b >= 0)
                    keys.append(((n << 24) | (a << 12) | b)[there])
                    owners.append(np.broadcast_to(fp[:, None, None], there.shape)[there])
                return np.concatenate(keys).astype(np.int32), np.concatenate(owners)

            return work

        return build

    one = prints.select("fp")
    stored, sought = expand(one, make(False), "key int, a long"), expand(one, make(True), "key int, b long")
    return sought.join(stored, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def link_documents(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` differing bits or fewer.

    Returns the id column, ``fp`` and ``component_id``, the smallest id in the group. Null and blank
    texts share fingerprint 0 and are linked like any other. Repeated rows stay; null ids join groups
    but name one only if it has no other id. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs.select(id_col, text_col), shingle, text_col, drop=(text_col,)))
    distinct = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("least")))
    groups = components(near_pairs(distinct, max_bits)).withColumnRenamed("node", "fp")
    groups = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(named, "component").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose id names their group, with all their columns.

    Rows without an id cannot name a group and all stay. Of rows equal in id and text, one stays.
    """
    chosen = link_documents(docs, shingle, max_bits, id_col, text_col).where(F.col(id_col) == F.col("component_id"))
    no_id = F.lit(-(2**63))
    chosen = chosen.select(F.col(id_col).cast("long").alias("key")).union(docs.sparkSession.range(1).select(no_id))
    # the other columns travel as one, so that none clashes with the key
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("key"), F.col(text_col).alias("text"), rest.alias("rest"))
    kept = keyed.join(chosen, "key", "left_semi").dropDuplicates(["key", "text"])
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns))
