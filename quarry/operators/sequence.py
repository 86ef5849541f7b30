"""Ordered per-stream windows that stay parallel when one stream holds a large share of rows.

A window partitioned by stream puts each stream in one task. ``chunk_streams`` splits every
stream with more than ``chunk_rows`` rows into contiguous chunks at approximate quantiles of its
order column (a small table of boundaries, one row per hot stream, collected once so every use
sees the same chunks). ``with_halo`` then appends to each chunk the last ``halo`` rows of the
chunk before it, so row-frame windows of up to ``halo`` preceding rows can be computed per
(stream, chunk) and the halo rows dropped afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedup import top_k_per_key


def chunk_streams(df: DataFrame, key: str, ts: str, chunk_rows: int = 1_000_000, min_chunk: int = 1) -> DataFrame:
    """Add ``_chunk`` (0, 1, ...) to each row: 0 for streams of at most ``chunk_rows`` rows; larger
    streams are cut at approximate quantiles of ``ts`` into chunks of about ``chunk_rows`` rows.
    Rows with equal ``ts`` always share a chunk, and chunks follow ``ts`` order. A stream whose
    cut leaves a chunk under ``min_chunk`` rows (possible only with heavy ties) stays whole."""
    t = F.col(ts).cast("timestamp_ntz").cast("timestamp") if dict(df.dtypes).get(ts, "").startswith("timestamp") else F.col(ts)
    tl = F.unix_micros(t) if dict(df.dtypes).get(ts, "").startswith("timestamp") else F.col(ts).cast("bigint")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") > chunk_rows)
    hot_rows = hot.collect()
    if not hot_rows:
        return df.withColumn("_chunk", F.lit(0))
    max_n = max(r["_n"] for r in hot_rows)
    k = math.ceil(max_n / chunk_rows)
    accuracy = int(min(2**31 - 1, max(10000, 4 * k)))
    ps = [i / k for i in range(1, k)]
    hot_keys = hot.select(key, "_n")
    b = (
        df.select(key, tl.alias("_t"))
        .join(F.broadcast(hot_keys), key)
        .groupBy(key, "_n")
        .agg(F.percentile_approx("_t", ps, accuracy).alias("_b"))
        .collect()
    )
    rows = []
    for r in b:
        ku = max(1, math.ceil(r["_n"] / chunk_rows))
        step = k / ku
        picked = sorted({r["_b"][int(round(step * j)) - 1] for j in range(1, ku)}) if ku > 1 else []
        rows.append((r[key], picked))
    key_type = dict(df.dtypes)[key]
    schema = f"{key} {key_type}, _bounds array<bigint>"

    def assign(rows_):
        bounds = df.sparkSession.createDataFrame(rows_, schema)
        j = df.withColumn("_tl", tl).join(F.broadcast(bounds), key, "left")
        chunk = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(F.size(F.filter("_bounds", lambda x: x < F.col("_tl"))))
        return j.withColumn("_chunk", chunk.cast("int")).drop("_bounds", "_tl")

    out = assign(rows)
    if min_chunk > 1:
        sizes = out.filter(F.col("_chunk") >= 0).groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_c"))
        short = {r[key] for r in sizes.filter(F.col("_c") < min_chunk).select(key).distinct().collect()}
        hot_short = short & {r[0] for r in rows}
        if hot_short:
            out = assign([r for r in rows if r[0] not in hot_short])
    return out


def with_halo(chunked: DataFrame, key: str, order: list[str], halo: int) -> DataFrame:
    """Chunked rows plus, for each (stream, chunk), the last ``halo`` rows of its previous chunk
    marked ``_halo``. The tails are a partial top-k, so only ``halo`` rows per chunk move. Chunks
    must hold at least ``halo`` rows (``chunk_streams(..., min_chunk=halo)``)."""
    rev = [F.col(c).desc() for c in order]
    tails = top_k_per_key(chunked, [key, "_chunk"], rev, halo, "_t").drop("_t")
    tails = tails.withColumn("_chunk", F.col("_chunk") + 1).withColumn("_halo", F.lit(True))
    return chunked.withColumn("_halo", F.lit(False)).unionByName(tails)


def chunk_window(key: str, order: list[str]) -> Window:
    """Window over one (stream, chunk) in order."""
    return Window.partitionBy(key, "_chunk").orderBy(*order)


def chunk_offsets(chunked: DataFrame, key: str) -> DataFrame:
    """Per (stream, chunk): rows in earlier chunks of the stream (for stream-wide positions)."""
    c = chunked.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return c.select(key, "_chunk", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_offset"))


def flags_before(df: DataFrame, key: str, order: list[str], flag: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Add ``_flags``: how many earlier rows of the stream have ``flag`` set; long streams are chunked."""
    chunked = chunk_streams(df, key, order[0], chunk_rows)
    one = F.when(F.col(flag), 1).otherwise(0)
    sums = chunked.groupBy(key, "_chunk").agg(F.sum(one).alias("_c"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(key).alias("_key"), F.col("_chunk").alias("_at"), F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    local = F.coalesce(F.sum(one).over(chunk_window(key, order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = chunked.withColumn("_local", local)
    rows = rows.join(sums, rows[key].eqNullSafe(sums["_key"]) & (rows["_chunk"] == sums["_at"]))
    return rows.withColumn("_flags", F.col("_local") + F.col("_offset")).drop("_key", "_at", "_offset", "_local", "_chunk")
