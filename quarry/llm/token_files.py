"""Token-id files for training: documents in id order, each compressed alone with a shared dictionary.

A dataset is a Parquet folder of blocks. A block holds the frames of neighbouring documents one after
the other, the offset where each frame ends, each document's id and token count, the number of ids
before it in its file, and the digest of the
dictionary its frames need. Reading one short document means finding its block by id, cutting out its
frame and decompressing only that. The dictionary is a one-row table beside the blocks. Spark writes
and reads both, so any storage that the cluster can reach will do.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarry.llm.pieces import library_table
from quarry.llm.texts import expand, slices
from quarry.session import shared_dir, ship_package

#: Documents from whose ids the shared dictionary is trained, at most, and its size.
SAMPLE_DOCS = 512
DICT_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
BLOCKS = "part int, start long, doc_ids array<long>, tokens array<int>, ends array<int>, dict_sha256 string, frames binary"


def sample_rows(docs: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct keys spread over the table: of each of ``rows`` hash slots, the least hash."""
    h = F.xxhash64(key)
    return docs.where(F.col(key).isNotNull()).groupBy(F.pmod(h, F.lit(rows)).alias("slot")).agg(F.min_by(key, h).alias(key)).select(key)


def packed(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes], size: int = DICT_BYTES) -> bytes:
    """A zstandard dictionary for packed ids; too few samples to train on serve as its raw content."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, files: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids below ``path`` in ascending id order.

    ``vocabulary`` is a ``tokenizers`` file that driver and workers can read. Null texts hold the end
    id alone. Null ids come first; rows with equal ids are ordered by text. The dictionary is trained
    on at most ``SAMPLE_DOCS`` documents; every document is written.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    table = library_table(vocabulary)
    width = 2 if max(vocabulary_size(vocabulary), end_id + 1) <= 1 << 16 else 4
    chosen = docs.join(F.broadcast(sample_rows(docs, "doc_id", SAMPLE_DOCS)), "doc_id").limit(2 * SAMPLE_DOCS)
    dictionary = train_dictionary([packed(i, width) for i in table.encode(pa.array([r.text for r in chosen.collect()], pa.string()))])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "dict_sha256 string, width int, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    fields = StructType.fromDDL(BLOCKS)
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        table = library_table(vocabulary)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=False, write_dict_id=False)
        part, start, held, size = -1, 0, [], 0

        def block():
            ends = np.cumsum([len(f) for _, _, f in held]).tolist()
            values = part, start, [d for d, _, _ in held], [n for _, n, _ in held], ends, digest, b"".join(f for _, _, f in held)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=fields.names)

        for batch in batches:
            for rows in slices(batch, 2):
                part = rows.column(0)[0].as_py()
                ids = table.encode(rows.column(2))
                for doc, i in zip(rows.column(1).to_pylist(), ids):
                    i = packed(i + end_id.to_bytes(4, "little"), width)
                    held.append((doc, len(i) // width, press.compress(i)))
                    size += len(held[-1][2])
                    if size >= BLOCK_BYTES:
                        yield block()
                        start, held, size = start + sum(n for _, n, _ in held), [], 0
        if held:
            yield block()

    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(files, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)


def read_token_files(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """Read a dataset back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit).

    With ``wanted``, a table with a column ``doc_id``, only the frames of these documents are
    decompressed. Ids that are null or not in the dataset give no row.
    """
    digest, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    total = F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("part").agg(F.sum(total).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def make():
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

        def work(base, doc_ids, tokens, ends, digests, places, frames):
            docs, starts, counts, ids = [], [], [], []
            for b, d, n, e, known, some, f in zip(*(c.to_pylist() for c in (base, doc_ids, tokens, ends, digests, places, frames))):
                if known != digest:
                    raise ValueError("a block needs another dictionary")
                some = range(len(d)) if some is None else some
                first, cuts = (b + np.cumsum([0, *n[:-1]])).tolist(), [0, *e]
                docs += [d[i] for i in some]
                counts += [n[i] for i in some]
                starts += [first[i] for i in some]
                ids += [np.frombuffer(press.decompress(f[cuts[i] : cuts[i + 1]]), f"<u{width}").astype("<u4").tobytes() for i in some]
            return docs, starts, counts, ids

        return work

    # one row per file, so the size is bounded by the number of files
    rows = blocks.join(F.broadcast(files), "part")
    if wanted is None:
        rows = rows.withColumn("places", F.lit(None).cast("array<int>"))
    else:
        held = blocks.select("part", "start", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
        rows = rows.join(held.groupBy("part", "start").agg(F.sort_array(F.collect_list("place")).alias("places")), ["part", "start"])
    rows = rows.select((F.col("base") + F.col("start")).alias("base"), "doc_ids", "tokens", "ends", "dict_sha256", "places", "frames")
    return expand(rows, make, "doc_id long, start long, n_tokens long, ids binary")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
