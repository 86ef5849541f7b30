"""Scoring texts by how well a language model compresses them.

A text is a sequence of lower-cased words and one end. The model codes each token as binary decisions:
first the five bits of its frequency class (how many bits its count in the training texts has, 0 for a
word never seen), then, for a new word only, the bits of its letters. A word's share of its class gives
the rest of its probability. Each decision is predicted from four hashed contexts, whose counts come
from all training texts; the predictions are mixed in the logistic domain with weights that a gate (which
bit is coded) selects and that every text adapts online as it is read.

Vocabulary and counts grow with the corpus, so neither driver nor tasks ever hold them. Texts are cut
into blocks of about 4 MB, each with the list of its distinct words; a join on the word brings every block
the corpus counts of its own words. A word has one row per block, so no word makes the join uneven. Only
the context table, whose size is fixed, is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import expand
from quarry.llm.token_files import new_folder
from quarry.session import short_lived_shuffles

CLASS_BITS, INPUTS, GATES = 5, 4, 13
#: Entries of the hashed table per context.
SLOTS = 1 << 17
#: Tokens after which a text updates its weights, where these start, and how far they move (per gate:
#: the bits of the class, then those of a letter).
STRIDE, START_WEIGHT = 64, 0.3
RATES = np.repeat(np.array([0.004, 0.0003], np.float32), [CLASS_BITS, GATES - CLASS_BITS])
#: Tokens whose decisions are counted at once.
PART_TOKENS = 1 << 16

#: Tokens are 32-bit places in the block's list of words, which spaces separate.
BLOCKS = "block long, doc_ids array<long>, trained array<boolean>, sizes array<int>, seen array<int>, words string, tokens binary"
COUNTED = ("places", "totals", "words", "sizes", "tokens")
SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, n_bytes long, base_score double, score double"


def cut_blocks():
    """Number the tokens of a slice of texts by a word list of their own; the end of a text is an empty word."""
    made = 0

    def work(doc_ids, trained, texts):
        nonlocal made
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
        flat, owner = lists.flatten(), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(flat), 0)
        coded = flat.filter(real).dictionary_encode()
        sizes = np.bincount(owner.filter(real).to_numpy(zero_copy_only=False), minlength=len(texts)).astype(np.int64)
        words = [b"", *coded.dictionary.cast(pa.binary()).to_pylist()]
        tokens = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1, np.cumsum(sizes), 0)
        learn = np.repeat(trained.to_numpy(zero_copy_only=False).astype(bool), sizes + 1)
        seen = np.bincount(tokens[learn], minlength=len(words))
        block = TaskContext.get().partitionId() << 32 | made
        made += 1
        return [block], [doc_ids], [trained], [sizes + 1], [seen], [b" ".join(words)], [tokens.tobytes()]

    return work


def slots(kind: int, contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Table entries of the decision ``node`` in each of its contexts (one row per context)."""
    h = (contexts * np.uint64(1024) + (node + np.uint64(256 * kind))) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h >>= np.uint64(64 - 17)
    return h.view(np.int64) + (np.arange(INPUTS) * SLOTS)[:, None]


def decisions(kind: int, values: np.ndarray, contexts: np.ndarray, bits: int):
    """Table entries, outcomes and gates of the binary decisions that code ``values``, bit by bit."""
    found, values = [], values.astype(np.uint64)
    for b in range(bits):
        node = np.uint64(1 << b) | values >> np.uint64(bits - b)
        found.append((slots(kind, contexts, node), (values >> np.uint64(bits - 1 - b)) & np.uint64(1)))
    gates = np.repeat(np.arange(bits) + kind * CLASS_BITS, len(values))
    return np.concatenate([f[0] for f in found], axis=1), np.concatenate([f[1] for f in found]).astype(np.float32), gates


class Block:
    """The tokens of a block with what their decisions depend on."""

    def __init__(self, sizes, tokens, words, counts):
        """``counts`` are those the model may know, per word of the block."""
        self.tokens, self.words, self.counts = tokens, words, counts
        self.classes = np.minimum(np.frexp(counts.astype(np.float64))[1], (1 << CLASS_BITS) - 1)
        self.tags = np.fromiter((xxhash.xxh3_64_intdigest(w) & 0xFFF for w in words), np.uint64, len(words))
        self.tails = np.fromiter((w[-1] if w else 0 for w in words), np.uint64, len(words))
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.at = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def events(self, chosen: np.ndarray):
        """Decisions that code the tokens at ``chosen``: entries, outcomes, gates and the token of each."""
        before, before2 = self.tokens[np.maximum(chosen - 1, 0)], self.tokens[np.maximum(chosen - 2, 0)]
        first, second = self.at[chosen] == 0, self.at[chosen] < 2
        last = np.where(first, 32, self.classes[before]).astype(np.uint64)
        last2 = np.where(second, 32, self.classes[before2]).astype(np.uint64)
        tag, tail = np.where(first, np.uint64(4096), self.tags[before]), np.where(first, np.uint64(0), self.tails[before])
        contexts = np.stack([last, last * np.uint64(64) + last2, tag, tail * np.uint64(64) + last])
        kinds = self.classes[self.tokens[chosen]]
        entries, bits, gates = decisions(0, kinds, contexts, CLASS_BITS)
        owner = np.tile(chosen, CLASS_BITS)
        new = chosen[kinds == 0]
        if not len(new):
            return entries, bits, gates, owner
        spelled = [self.words[t] + b" " for t in self.tokens[new].tolist()]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        letters = np.frombuffer(b"   " + b"".join(spelled), np.uint8).astype(np.uint64)
        at = np.arange(len(letters) - 3) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b, c = (np.where(at >= n, letters[3 - n : len(letters) - n], np.uint64(32)) for n in (1, 2, 3))
        ab = a * np.uint64(256) + b
        contexts = np.stack([a, ab, ab * np.uint64(256) + c, np.minimum(at, 15).astype(np.uint64)])
        more = decisions(1, letters[3:], contexts, 8)
        owner = np.concatenate([owner, np.tile(np.repeat(new, sizes), 8)])
        return (*(np.concatenate(pair, axis=-1) for pair in zip((entries, bits, gates), more)), owner)


def read_block(sizes, tokens, words, places, totals):
    """Arrays of one stored block; ``places`` and ``totals`` hold the corpus counts of its words."""
    words = words.as_buffer().to_pybytes().split(b" ")
    counts = np.zeros(len(words), np.int64)
    counts[places.values.to_numpy()] = totals.values.to_numpy()
    return sizes.values.to_numpy(), np.frombuffer(tokens.as_buffer(), np.int32), words, counts


def count_decisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes per table entry over all training texts of a task.

    A token of a training text is part of its word's count. It is left out here, so that the model
    learns how often words are new or rare in texts it has not seen.
    """
    outcomes = np.zeros(2 * INPUTS * SLOTS, np.int64)
    for batch in batches:
        for trained, places, totals, words, sizes, tokens in zip(*batch.columns):
            sizes, tokens, words, counts = read_block(sizes, tokens, words, places, totals)
            block = Block(sizes, tokens, words, np.maximum(counts - 1, 0))
            learn = np.flatnonzero(np.repeat(trained.values.to_numpy(zero_copy_only=False).astype(bool), sizes))
            for i in range(0, len(learn), PART_TOKENS):
                entries, bits, _, _ = block.events(learn[i : i + PART_TOKENS])
                outcomes += np.bincount((entries * 2 + bits.astype(np.int64)).ravel(), minlength=len(outcomes))
    entry = np.flatnonzero(outcomes[::2] + outcomes[1::2])
    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (entry, outcomes[1::2][entry], outcomes[::2][entry])], names=["entry", "ones", "zeros"])


def score_blocks(table: np.ndarray, masses: np.ndarray, total: int, distinct: int):
    """Score the texts of blocks; ``masses`` are the training tokens per frequency class."""

    def score(sizes, tokens, words, counts):
        block = Block(sizes, tokens, words, counts)
        known = np.where(counts > 0, counts, 1) / np.where(counts > 0, np.maximum(masses[block.classes], 1), 1)
        logs = np.bincount(block.doc, np.log(known)[tokens], len(sizes))
        weights = np.full((INPUTS, len(sizes), GATES), START_WEIGHT, np.float32)
        rank = np.zeros(len(sizes), np.int64)
        step = block.at // STRIDE
        order = np.argsort(step, kind="stable")
        for chosen in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            entries, bits, gates, owner = block.events(chosen)
            active = np.flatnonzero(np.bincount(block.doc[chosen]))
            rank[active] = np.arange(len(active))
            owner = rank[block.doc[owner]]
            inputs, cell = table[entries], owner * GATES + gates
            now = weights[:, active].reshape(INPUTS, -1)
            z = np.clip((inputs * now[:, cell]).sum(axis=0), -12, 12)
            chance = 1 / (1 + np.exp(-z))
            logs[active] += np.bincount(owner, np.log(np.where(bits == 1, chance, 1 - chance)), len(active))
            errors = (bits - chance) * inputs
            moves = np.stack([np.bincount(cell, e, now.shape[1]) for e in errors])
            weights[:, active] += moves.reshape(INPUTS, -1, GATES) * RATES
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        sums = (np.bincount(block.doc, v[tokens], len(sizes)) for v in (counts > 0, lengths, base))
        return (*sums, logs / np.log(10))

    def make():
        def work(doc_ids, trained, places, totals, words, sizes, tokens):
            found = [score(*read_block(*row)) for row in zip(sizes, tokens, words, places, totals)]
            known, size, base, logs = (np.concatenate(v) for v in zip(*found))
            return doc_ids.flatten(), trained.flatten(), sizes.flatten().cast(pa.int64()), known.astype(np.int64), size.astype(np.int64) - 1, base, logs

        return work

    return make


def count_words(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store the blocks of ``rows`` with the corpus counts of their words, and the counts, below ``path``."""
    spark = rows.sparkSession

    def store(df, name):
        df.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    blocks = store(expand(rows, cut_blocks, BLOCKS), "blocks")
    used = blocks.select("block", F.posexplode(F.arrays_zip(F.split("words", " ").alias("word"), "seen")).alias("place", "w")).select("block", "place", "w.word", "w.seen")
    counts = store(used.where("seen > 0").groupBy("word").agg(F.sum("seen").alias("total")), "counts")
    found = store(used.drop("seen").join(counts, "word").groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("total").alias("totals")), "found")
    joined = blocks.drop("seen").join(found, "block", "left")
    empty = (F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("places", "array<int>"), ("totals", "array<bigint>")))
    return store(joined.select("doc_ids", "trained", "sizes", "words", "tokens", *empty), "counted"), counts


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts where ``trained`` holds.

    One row per row of ``docs``: ``doc_id``, ``trained``, ``n_tokens`` (words and one end), ``n_known``
    (tokens found in training texts), ``train_tokens``, ``base_score`` (log10 probability under word
    frequencies alone), ``score`` (log10 probability under the model) and ``bits_per_byte``. A null or
    empty text is one end. A null ``trained`` counts as false. Other columns of ``docs`` are not returned.
    Without training texts every decision starts as an even chance.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "text-model")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col(text_col).alias("text"))
    with short_lived_shuffles(spark):
        counted, counts = count_words(rows, path)
        kind = F.least(F.length(F.bin("total")), F.lit((1 << CLASS_BITS) - 1))
        by_class = counts.groupBy(kind.alias("kind")).agg(F.sum("total").alias("n"), F.count("*").alias("v")).collect()
        masses = np.zeros(1 << CLASS_BITS, np.int64)
        for k, n, _ in by_class:
            masses[k] = n
        total, distinct = int(masses.sum()), sum(r.v for r in by_class)

        outcomes = counted.select("trained", *COUNTED).mapInArrow(count_decisions, "entry long, ones long, zeros long")
        table = np.zeros(INPUTS * SLOTS, np.float32)
        learned = outcomes.groupBy("entry").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).toPandas()
        table[learned.entry] = np.log((learned.ones + 0.4) / (learned.zeros + 0.4))
    scored = expand(counted.select("doc_ids", "trained", *COUNTED), score_blocks(table, masses, total, distinct), SCORES)
    per_byte = -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", per_byte.alias("bits_per_byte"))
