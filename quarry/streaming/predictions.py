"""Smoothing per-stream class predictions, and holding the last result on frames without one.

Input rows are frames: (stream_id, event_id, ts, class, confidence), class NULL when nothing was
detected, and optionally ``reset``. Smoothing takes the majority class of the last ``n`` detections (ties
to the lowest class) with that class's mean confidence; under ``min_n`` detections the raw prediction
passes. A frame with ``reset`` ends a segment: the next frame starts with no detections and nothing shown.

The streaming form applies the same windows, per micro-batch, to the stretch of each stream from its
earliest new frame on, with the detections before it as context, so the order of arrival does not change
the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import top_k_per_key
from ..operators.sequence import chunk_offsets, chunk_streams, chunk_window, flags_before, with_halo
from ..session import materialize
from .corrections import join_by_stream, read_corrected, run_corrected, time_position


def _majority(buf: Column) -> Column:
    """(class, mean confidence) of the most frequent class in an array of (c, p) structs, lowest class on ties."""
    classes = F.array_distinct(F.transform(buf, lambda x: x["c"]))
    scored = F.transform(classes, lambda c: F.struct(F.size(F.filter(buf, lambda x: x["c"] == c)).alias("n"), (-c).alias("neg"), c.alias("c")))
    best = F.array_max(scored)["c"]
    picked = F.filter(buf, lambda x: x["c"] == best)
    mean = F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x["p"]) / F.size(picked)
    return F.struct(best.alias("c"), mean.alias("p"))


# Frame order within a stream; class and confidence break ties between frames that share a time
# and an event id, so batch and streaming forms number such frames alike (NULLs first).
ORDER = ["ts", "event_id", "class", "confidence"]


def in_segments(frames: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Add ``segment``: the stream and how many resets came before the frame."""
    resets = F.lit(0).cast("long")
    if "reset" in frames.columns:
        frames = flags_before(frames, "stream_id", ORDER, "reset", chunk_rows)
        resets = F.col("_flags").cast("long")
    return frames.withColumn("segment", F.struct("stream_id", resets.alias("resets"))).drop("_flags")


def smooth_detections(detections: DataFrame, key: str, order: list[str], n: int, min_n: int, chunk_rows: int) -> DataFrame:
    """Add ``smoothed_class``, ``smoothed_confidence`` and ``buffer_size`` to rows that all have a class.

    Long streams are split into ordered chunks with the previous chunk's last detections as a halo
    (see ``quarry.operators.sequence``), so one busy stream does not occupy a single task.
    """
    d = with_halo(chunk_streams(detections, key, order[0], chunk_rows, min_chunk=n - 1), key, order, n - 1)
    w = chunk_window(key, order).rowsBetween(1 - n, 0)
    p = F.col("confidence").cast("double")
    d = d.withColumn("_buf", F.collect_list(F.struct(F.col("class").alias("c"), p.alias("p"))).over(w)).filter(~F.col("_halo"))
    m = _majority(F.col("_buf"))
    small = F.size("_buf") < min_n
    return d.select(
        *detections.columns,
        F.when(small, F.col("class")).otherwise(m["c"]).cast("int").alias("smoothed_class"),
        F.when(small, p).otherwise(m["p"]).alias("smoothed_confidence"),
        F.size("_buf").cast("int").alias("buffer_size"),
    )


def smooth_predictions(frames: DataFrame, n: int = 10, min_n: int = 5, chunk_rows: int = 1_000_000) -> DataFrame:
    """Batch form: one row per detection with its smoothed class and confidence and buffer size."""
    d = in_segments(frames, chunk_rows).filter(F.col("class").isNotNull()).withColumn("class", F.col("class").cast("int"))
    d = smooth_detections(d, "segment", ORDER, n, min_n, chunk_rows)
    return d.select("stream_id", "event_id", "ts", "class", "smoothed_class", "smoothed_confidence", "buffer_size")


def confidence_band(c: Column) -> Column:
    return F.when(c.isNull(), None).when(c > 70, "high").when(c > 50, "medium").otherwise("low")


def _per_chunk(rows: DataFrame, per_chunk: DataFrame, key: str) -> DataFrame:
    """Join one-row-per-(stream, chunk) values onto rows; a NULL stream id is a stream too."""
    r = per_chunk.withColumnRenamed(key, "_s").withColumnRenamed("_chunk", "_c")
    return rows.join(r, rows[key].eqNullSafe(r["_s"]) & (rows["_chunk"] == r["_c"])).drop("_s", "_c")


def number_frames(frames: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``frame_no``, the 1-based place in the stream."""
    f = chunk_streams(frames, "stream_id", "ts", chunk_rows)
    f = _per_chunk(f.withColumn("_local", F.row_number().over(chunk_window("stream_id", ORDER))), chunk_offsets(f, "stream_id"), "stream_id")
    return f.withColumn("frame_no", (F.col("_local") + F.col("_offset")).cast("bigint")).drop("_local", "_offset", "_chunk")


def label_frames(frames: DataFrame, n: int = 10, min_n: int = 5, chunk_rows: int = 1_000_000) -> DataFrame:
    """All frames with their number, smoothed result (detections) and the result shown.

    Each frame is either a smoothed detection or a frame without one, so the two are unioned, never
    joined: repeated event ids keep one row per frame. A chunk's frames before its first detection take
    the last result of earlier chunks (a small table of one row per chunk). The frames feed several
    passes, so they are written once to the checkpoint folder.
    """
    frames = in_segments(number_frames(frames, chunk_rows), chunk_rows)
    frames = materialize(frames.withColumn("class", F.col("class").cast("int")).withColumn("confidence", F.col("confidence").cast("double")))
    order = [*ORDER, "frame_no"]  # exact repeats of a frame keep the order of their numbers
    s = smooth_detections(frames.filter(F.col("class").isNotNull()), "segment", order, n, min_n, chunk_rows)
    f = chunk_streams(s.unionByName(frames.filter(F.col("class").isNull()), allowMissingColumns=True), "segment", "ts", chunk_rows)
    upto = chunk_window("segment", order).rowsBetween(Window.unboundedPreceding, 0)
    res = F.struct(F.col("smoothed_class").alias("c"), F.col("smoothed_confidence").alias("p"))
    f = f.withColumn("_shown", F.last(F.when(F.col("smoothed_class").isNotNull(), res), ignorenulls=True).over(upto))
    last_per_chunk = f.groupBy("segment", "_chunk").agg(F.max_by("_shown", "frame_no").alias("_end"))
    earlier = Window.partitionBy("segment").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_chunk.select("segment", "_chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    shown = F.coalesce(F.col("_shown"), F.col("_carry"))
    f = _per_chunk(f, carry, "segment").withColumn("shown_class", shown["c"].cast("int")).withColumn("shown_confidence", shown["p"])
    return f.drop("_shown", "_carry", "_chunk", "segment")


def hold_last(frames: DataFrame, warmup: int = 30, n: int = 10, min_n: int = 5, chunk_rows: int = 1_000_000) -> DataFrame:
    """Batch form: per frame after the first ``warmup``, the shown class and confidence and a band.

    Detection frames show their smoothed result; other frames repeat the latest earlier one.
    """
    return held_from_frames(label_frames(frames, n, min_n, chunk_rows), warmup)


FRAME_SCHEMA = (
    "stream_id string, event_id bigint, ts timestamp_ntz, class int, frame_no bigint, smoothed_class int, "
    "smoothed_confidence double, buffer_size int, shown_class int, shown_confidence double"
)


def stream_frames(frames: DataFrame, target: str, checkpoint: str, n: int = 10, min_n: int = 5) -> None:
    """Streaming form: store the frames that have arrived and their results below ``target``."""
    at = time_position("ts")
    place = F.struct("ts", "event_id", "class", "confidence")

    def stretch(rows, starts):
        known = join_by_stream(rows, starts, "stream_id").withColumn("at", at)
        old = known.where("at < start")
        cut = F.max(F.when(F.col("reset"), place)) if "reset" in rows.columns else F.lit(None)
        counts = old.groupBy("stream_id").agg(F.count("*").alias("before"), cut.alias("cut"))
        seen = join_by_stream(old.where("class is not null"), counts.drop("before"), "stream_id")
        seen = seen.where(F.col("cut").isNull() | (place > F.col("cut"))) if "reset" in rows.columns else seen
        context = top_k_per_key(seen, ["stream_id"], [F.desc(c) for c in ORDER], n).drop("rank", "cut")
        context = materialize(context)
        held = context.groupBy("stream_id").agg(F.count("*").alias("held"))
        found = label_frames(known.where("at >= start").unionByName(context), n, min_n).where("at >= start").drop("start")
        found = join_by_stream(join_by_stream(found, counts.drop("cut"), "stream_id", "left"), held, "stream_id", "left")
        number = F.col("frame_no") + F.coalesce("before", F.lit(0)) - F.coalesce("held", F.lit(0))
        columns = [c.split()[0] for c in FRAME_SCHEMA.split(", ")]
        return found.withColumn("frame_no", number).select(*columns, "at"), starts

    run_corrected(frames, "stream_id", at, stretch, target, checkpoint)


def stored_frames(spark: SparkSession, target: str) -> DataFrame:
    """All frames that have arrived, with their results."""
    return read_corrected(spark, target, "stream_id", FRAME_SCHEMA)


def smoothed_from_frames(out: DataFrame) -> DataFrame:
    """Detection rows of the streaming output, in the batch form's columns."""
    return out.filter(F.col("class").isNotNull()).select(
        "stream_id", "event_id", "ts", "class", "smoothed_class", "smoothed_confidence", "buffer_size"
    )


def held_from_frames(out: DataFrame, warmup: int = 30) -> DataFrame:
    """Frames after the warm-up from the streaming output, in the batch form's columns."""
    return out.filter(F.col("frame_no") > warmup).select(
        "stream_id", "event_id", "frame_no", "shown_class", "shown_confidence", confidence_band(F.col("shown_confidence")).alias("band")
    )
