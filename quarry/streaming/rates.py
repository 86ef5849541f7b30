"""Rolling event rate per stream: mean of 1/gap over the last ``n`` gaps between events.

The batch form is a row-frame window. The streaming form applies it, per micro-batch, to the stretch of
each stream from its earliest new event on, with the ``n`` events before it as context. Both order a stream
by (ts, event_id), so the order of arrival does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import top_k_per_key
from ..operators.sequence import chunk_streams, chunk_window, with_halo
from ..session import materialize
from .corrections import join_by_stream, read_corrected, run_corrected, time_position

OUT_SCHEMA = "user_id bigint, event_id bigint, gap_seconds double, rate double, rolling_rate double"


def rolling_rate(
    events: DataFrame, key: str = "user_id", ts: str = "ts", tie: str = "event_id", n: int = 30, chunk_rows: int = 1_000_000, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Batch form: per event, seconds since the stream's previous event, 1/gap and the rolling mean.

    Streams longer than ``chunk_rows`` are split into ordered chunks, each carrying the previous
    chunk's last ``n`` events as a halo, so a very active stream is spread over many tasks. Columns in
    ``keep`` pass through.
    """
    c = with_halo(chunk_streams(events.select(key, tie, ts, *keep), key, ts, chunk_rows, min_chunk=n), key, [ts, tie], n)
    w = chunk_window(key, [ts, tie])
    prev = F.lag(ts).over(w)
    gap = F.timestamp_diff("MICROSECOND", prev, F.col(ts)) / 1e6
    e = c.select(key, tie, ts, *keep, "_chunk", "_halo", gap.alias("gap_seconds"))
    e = e.withColumn("rate", F.when(F.col("gap_seconds") != 0, 1.0 / F.col("gap_seconds")))
    e = e.withColumn("rolling_rate", F.avg("rate").over(w.rowsBetween(1 - n, 0)))
    return e.filter(~F.col("_halo")).select(
        F.col(key).cast("bigint").alias("user_id"),
        F.col(tie).cast("bigint").alias("event_id"),
        "gap_seconds",
        "rate",
        "rolling_rate",
        *keep,
    )


def stream_rolling_rate(events: DataFrame, target: str, checkpoint: str, n: int = 30) -> None:
    """Streaming form: store the events that have arrived (``user_id, event_id, ts``) and their rates below ``target``."""
    at = time_position("ts")

    def stretch(rows, starts):
        known = join_by_stream(rows, starts, "user_id").withColumn("at", at)
        before = top_k_per_key(known.where("at < start"), ["user_id"], [F.desc("ts"), F.desc("event_id")], n).drop("rank")
        part = materialize(known.where("at >= start").unionByName(before))
        found = rolling_rate(part, n=n, keep=("at", "start"))
        return found.where("at >= start").drop("start"), starts

    run_corrected(events.select("user_id", "event_id", "ts"), "user_id", at, stretch, target, checkpoint)


def stored_rolling_rate(spark: SparkSession, target: str) -> DataFrame:
    """The rates of all events that have arrived."""
    return read_corrected(spark, target, "user_id", OUT_SCHEMA)
