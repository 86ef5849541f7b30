"""Packing documents into sequences of a fixed length by minimum bin slack.

The lengths of all pieces make a histogram with at most one row per possible length. From it the driver
draws up the bins. Each bin takes the longest length left and, by a bitset over reachable sums, the
combination of lengths left that fills it best. The combination is used for as many bins as the counts
allow and is then removed. So the plan depends on the number of distinct lengths, not on the number of
documents. Pieces find their places in it by their rank among pieces of their length. Documents of different
groups, such as languages, can be kept in sequences of their own; each group then has its own plan.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.pieces import library_table
from quarry.llm.texts import derive
from quarry.llm.token_files import new_folder
from quarry.session import ship_package

SEQUENCE = 2048


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, with repeats up to ``counts``, whose sum comes closest to ``room`` from below."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        for _ in range(min(counts[length], room // length)):
            more = (reach | (reach << length)) & mask
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken.append(length)
            total -= length
    return taken


def plan_bins(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, list[int]]]:
    """Bins for a histogram of lengths: (first bin number, number of such bins, their lengths)."""
    left, bins, plan = {k: n for k, n in counts.items() if n}, 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = [longest, *fullest({k: n for k, n in left.items() if n}, size - longest)]
        left[longest] += 1
        need = Counter(used)
        times = min(left[k] // n for k, n in need.items())
        for k, n in need.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append((bins, times, used))
        bins += times
    return plan


def places(plan: list[tuple[int, int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of its places: first rank, first bin, places per bin, offset in the bin."""
    runs: dict[int, list] = {}
    ranks: Counter = Counter()
    for first, times, used in plan:
        at = 0
        for length, n in sorted(Counter(used).items()):
            runs.setdefault(length, []).append((ranks[length], first, n, at))
            ranks[length] += n * times
            at += n * length
    return {k: tuple(np.array(c, np.int64) for c in zip(*v)) for k, v in runs.items()}


def cut_texts(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` ids, with their rank among the pieces of that group and length in their task."""
    ship_package(docs.sparkSession)

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        from quarry.llm.texts import slices

        table, seen, part = library_table(vocabulary), Counter(), TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for rows in slices(batch, 1):
                out = []
                for doc, group, ids in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), table.encode(rows.column(1))):
                    ids += end
                    for n, at in enumerate(range(0, len(ids), 4 * size)):
                        piece = ids[at : at + 4 * size]
                        out.append((doc, group, n, at // 4, len(piece) // 4, part, seen[group, len(piece)], piece))
                        seen[group, len(piece)] += 1
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["doc_id", "group", "piece", "start", "length", "part", "rank", "ids"])

    return docs.mapInArrow(run, "doc_id long, group string, piece int, start long, length long, part int, rank long, ids binary")


def pack_texts(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", carry: Column | str = "ids", group: Column | str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the plan finds.

    A document is its ids by the ``tokenizers`` file ``vocabulary`` and then ``end_id``. Only longer
    documents are cut, into pieces of ``size``. Returns a row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``sequence_id``, ``offset`` and what ``carry`` makes of the piece's ``ids``
    (binary, little-endian unsigned 32-bit), by default these themselves. Null and empty texts are their end id; null and repeated ids are packed like others.
    With ``group``, of which there should be few values, no sequence holds documents of two groups, and
    the result has the column ``group``, empty for null.

    The pieces are written once to the shared folder, so ranks stay the same if a task is repeated.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "pieces")
    kind = F.lit("") if group is None else F.coalesce((F.col(group) if isinstance(group, str) else group).cast("string"), F.lit(""))
    cut_texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), kind.alias("group")), vocabulary, size, end_id).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path).select("doc_id", "group", "piece", "start", "length", "part", "rank", carry)
    counts = pieces.groupBy("group", "length", "part").agg(F.count("*").alias("n"))
    totals: dict[str, dict[int, int]] = {}
    for r in counts.groupBy("group", "length").agg(F.sum("n").alias("n")).collect():  # one row per group and length
        totals.setdefault(r.group, {})[r.length] = r.n
    found, bins = {}, 0
    for name, lengths in sorted(totals.items()):
        plan = [(first + bins, times, used) for first, times, used in plan_bins(lengths, size)]
        found[name] = places(plan)
        bins += sum(times for _, times, _ in plan)
    before = Window.partitionBy("group", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("group", "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["group", "length", "part"]).withColumn("rank", F.col("rank") + F.col("base")).drop("base", "part")

    def make():
        def work(lengths, ranks, groups):
            lengths, ranks, coded = np.asarray(lengths), np.asarray(ranks), groups.dictionary_encode()
            bins, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            codes = coded.indices.to_numpy(zero_copy_only=False)
            for code, name in enumerate(coded.dictionary.to_pylist()):
                for length in np.unique(lengths[codes == code]).tolist():
                    at = np.nonzero((lengths == length) & (codes == code))[0]
                    first_rank, first_bin, each, offset = found[name][length]
                    run = np.searchsorted(first_rank, ranks[at], side="right") - 1
                    within = ranks[at] - first_rank[run]
                    bins[at] = first_bin[run] + within // each[run]
                    offsets[at] = offset[run] + within % each[run] * length
            return bins, offsets

        return work

    return derive(ranked, make, "sequence_id long, offset long", ("length", "rank", "group"), ("rank",) if group is not None else ("rank", "group"))
