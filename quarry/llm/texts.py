"""Running a function over whole texts in Spark tasks, and hashing their words."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarry.session import ship_package

#: Bytes of input handled at once in a Python worker; one longer text is handled alone.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` (text, binary or list) holds about ``SLICE_BYTES`` per part.

    Behind the last part, the memory that Arrow keeps for reuse goes back to the system: a Python worker
    lives on, and would hold the most it ever used through all later steps.
    """
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 8)
    elif pa.types.is_string(values.type) or pa.types.is_binary(values.type):
        sizes = pc.binary_length(values)
    else:
        sizes = pa.array(np.full(len(values), 256))
    ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0), dtype=np.int64) + 16)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
    pa.default_memory_pool().release_unused()


def derive(df: DataFrame, make: Callable, fields: str, inputs: tuple[str, ...] = ("text",), drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns ``fields`` (a DDL list), computed from ``inputs`` in Arrow batches.

    ``make()`` runs once per task and returns a function from the input columns (Arrow arrays of a
    slice of rows) to one sequence per new column. Other columns pass through, but for those in
    ``drop`` and those whose name a new column takes.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new} | {c.lower() for c in drop}
    passed = [c for c in df.columns if c.lower() not in taken]
    order = passed + [c for c in dict.fromkeys(inputs) if c not in passed]
    at = [order.index(c) for c in inputs]
    kinds = [to_arrow_type(f.dataType) for f in new]
    schema = StructType([df.schema[c] for c in passed] + list(new))
    names, n_passed = schema.names, len(passed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, at[0]):
                made = work(*(part.column(i) for i in at))
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=k) for v, k in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(n_passed)] + made, names=names)

    return df.select(*(F.col(f"`{c}`") for c in order)).mapInArrow(run, schema)


def expand(df: DataFrame, make: Callable, fields: str) -> DataFrame:
    """Replace the rows of ``df`` by others: ``make()`` runs once per task and returns a function from
    a slice of rows (one Arrow array per column; the last column sizes the slices) to one sequence per
    column of ``fields``, all of one length."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(fields)
    kinds, names = [to_arrow_type(f.dataType) for f in schema], schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = work(*part.columns)
                yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, type=k) for v, k in zip(made, kinds)], names=names)

    return df.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; a null text is empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored and that nothing refers to.

    Spark does so once both garbage collectors have seen that the steps are gone, which by itself may
    come long after the disk is full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the word stays in this bounded table."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_table(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in a row, and each text's first word there (plus the end)."""
    found = [t.split() for t in texts]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) for w in found], out=starts[1:])
    return hashes.of([w for words in found for w in words]), starts


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs of words from the hashes of both."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, built by doubling."""
    if length == 1:
        return words
    half = length // 2
    h = window_hashes(words, half)
    h = join_hashes(h[: max(0, len(h) - half)], h[half:])
    return join_hashes(h[: max(0, len(h) - 1)], words[2 * half :]) if length % 2 else h
