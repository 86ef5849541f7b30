"""Near-duplicate vectors by random-hyperplane hashing, exact cosine checks and connected components.

Vectors that share all signs of a table meet in a bucket. Buckets are compared in blocks of bounded
size by matrix products, and a block returns one row per linked vector, never its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.texts import derive
from quarry.session import materialize, ship_package

COSINE = 0.98
#: Share of the pairs just at the cosine limit that may meet in no table.
MISSED = 3e-4
#: Vectors of a bucket compared at once with as many others.
BLOCK = 1024
SEED = 7


def table_sizes(count: int, cosine: float, missed: float) -> tuple[int, int]:
    """Tables and signs per table for ``count`` vectors.

    Signs grow with the logarithm of the count, so that a vector meets less than one unrelated vector
    per table at any size. A hyperplane separates two vectors with probability angle / pi, which says
    how many tables leave out no more than ``missed`` of the pairs at the limit.
    """
    signs = min(62, math.ceil(math.log2(count + 1)) + 1)
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return max(1, math.ceil(math.log(missed) / math.log1p(-min(together, 1 - 1e-12)))), signs


def signatures(vectors: np.ndarray, planes: np.ndarray, tables: int, signs: int) -> np.ndarray:
    """For each vector and table, on which side of the table's hyperplanes it lies, as an integer."""
    out = np.zeros((len(vectors), tables), np.int64)
    for at in range(0, len(vectors), BLOCK):
        sides = (vectors[at : at + BLOCK] @ planes > 0).reshape(-1, tables, signs)
        bits = np.pad(sides, ((0, 0), (0, 0), (0, 64 - signs)))
        out[at : at + BLOCK] = np.packbits(bits, axis=2, bitorder="little").view("<i8")[:, :, 0]
    return out


def describe(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Replace each usable vector by its digest and its components as doubles; others by nulls."""

    def make():
        def work(column):
            digests, contents = [], []
            for v in column.to_pylist():
                v = None if not v or None in v else np.array(v, np.float64) + 0.0  # -0.0 and 0.0 are the same component
                v = v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None
                contents.append(v)
                digests.append(v and hashlib.blake2b(v, digest_size=16).digest())
            return digests, contents

        return work

    return derive(vectors, make, "digest binary, vector binary", (vector_col,), (vector_col,))


def with_signs(vectors: DataFrame, tables: int, signs: int) -> DataFrame:
    """Add the signature of ``vector`` in each table."""

    def make():
        planes: dict[int, np.ndarray] = {}

        def work(column):
            rows = column.to_pylist()
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(rows):
                by_size.setdefault(len(v) // 8, []).append(i)
            out = np.zeros((len(rows), tables), np.int64)
            for size, at in by_size.items():
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, size]).standard_normal((size, tables * signs))
                out[at] = signatures(scaled([rows[i] for i in at]), planes[size], tables, signs)
            return (list(out),)

        return work

    return derive(vectors, make, "signs array<long>", ("vector",))


def scaled(vectors: list[bytes]) -> np.ndarray:
    """A row per vector, divided by its largest component, so that no product overflows."""
    x = np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
    return x / np.abs(x).max(axis=1, keepdims=True)


def blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket out to blocks: ``members`` with ``block``, ``part`` and ``first``.

    A bucket is split into parts of about ``BLOCK`` vectors, and every two parts meet in one block, as
    does each part with itself. ``first`` says whether a row's part is the first of its block. Vectors
    alone in their bucket are left out.
    """
    bucket = ["label", "width", "table", "side"]
    sizes = members.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK)
    dealt = members.join(sizes, bucket).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("n"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.xxhash64(*bucket, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select("n", "table", block.alias("block"), (F.col("part") <= F.col("other")).alias("first"), (F.col("part") == F.col("other")).alias("alone"))


def consecutive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one ``block`` after another, from batches sorted by it."""
    held, current = [], None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if held and block[a] != current:
                    yield pa.Table.from_batches(held)
                    held = []
                current = block[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def links_in_block(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Linked vectors of a block, the number of vectors each is linked to, and one that it hangs together with.

    A pair counts only in the first table in which its vectors share all signs.
    """
    first, alone = rows["first"].to_numpy(), rows["alone"].to_numpy()
    x = scaled(rows["vector"].to_pylist())
    left = np.flatnonzero(first)
    right = left if alone[0] else np.flatnonzero(~first)
    norms = np.einsum("ij,ij->i", x, x)
    near = x[left] @ x[right].T / np.sqrt(norms[left][:, None] * norms[right]) >= cosine
    i, j = np.nonzero(np.triu(near, 1) if alone[0] else near)
    if not len(i):
        return None
    i, j = left[i], right[j]
    table = rows["table"][0].as_py()
    if table:
        signs = np.stack(rows["earlier"].to_numpy())
        new = np.ones(len(i), bool)
        for t in range(table):
            new &= signs[i, t] != signs[j, t]
        i, j = i[new], j[new]
    copies = rows["copies"].to_numpy()
    others = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
    group, before = np.arange(len(x)), None
    while before is None or (group != before).any():
        before = group.copy()
        least = np.minimum(group[i], group[j])
        np.minimum.at(group, i, least)
        np.minimum.at(group, j, least)
        group = group[group]
    linked, n = np.flatnonzero(others), rows["n"].to_numpy()
    return n[linked], others[linked].astype(np.int64), n[group[linked]]


def compare(members: DataFrame, cosine: float) -> DataFrame:
    """Per block and linked vector: ``n``, ``others`` (vectors linked to it) and ``near`` (one of its group)."""
    ship_package(members.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in consecutive(batches):
            found = links_in_block(rows, cosine)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["n", "others", "near"])

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(run, "n long, others long, near long")


def link_vectors(vectors: DataFrame, cosine: float = COSINE, missed: float = MISSED, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them.

    Returns a row per vector: the id, ``n_links`` (vectors linked to it directly), ``component_id`` (the
    smallest id reachable, itself included) and ``kept`` (whether that is its own id). Every link has
    passed the exact check in double precision. A pair just at the limit is missed with a probability
    of ``missed`` at most, closer pairs more rarely. Meant for high cosines: low ones need many tables.

    Equal vectors are handled as one with a count, so many copies cost one comparison. Vectors of
    different length are not linked. Those with a null label, that are null, empty or zero, or hold a
    null or non-finite component are linked with nothing. Rows that repeat an id are vectors of their own.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    rows = materialize(describe(rows, "v"))
    usable = rows.where("label is not null and digest is not null")
    same = usable.groupBy("label", "digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    # a row repeated under one id may hold two vectors, so nodes are numbered by label and digest
    same = materialize(same.select(F.xxhash64("label", "digest").alias("n"), "label", "digest", "node", "copies", "vector"))
    tables, signs = table_sizes(same.count(), cosine, missed)
    firsts = materialize(with_signs(same, tables, signs))
    members = firsts.select("n", "label", F.length("vector").alias("width"), F.posexplode("signs").alias("table", "side"))
    content = firsts.select("n", "copies", "vector", "signs")
    members = blocks(members).join(content, "n").withColumn("earlier", F.slice("signs", 1, F.col("table"))).drop("signs")
    found = materialize(compare(members, cosine))
    others = found.groupBy("n").agg(F.sum("others").alias("others"))
    links = found.select(F.col("n").alias("a"), F.col("near").alias("b"))
    groups = firsts.select("n", "label", "digest", "node", "copies").join(components(links).withColumnRenamed("node", "n"), "n", "left")
    groups = groups.withColumn("component", F.coalesce("component", "n"))
    named = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = groups.join(named, "component").join(others, "n", "left").select("label", "digest", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    found = rows.select("id", "label", "digest").join(groups, ["label", "digest"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
