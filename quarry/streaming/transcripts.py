"""Turning each camera's stream of hand-sign predictions into the letters shown.

A camera's frames count in the order of ``frame_no``. A frame with ``reset`` ends a segment, and each segment
has a transcript of its own. The streaming form computes, per micro-batch, the segments again that a new
frame may change: those from the segment on in which a camera's earliest new frame falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import top_k_per_key
from ..operators.sequence import chunk_streams, chunk_window, flags_before, with_halo
from ..session import materialize
from .corrections import join_by_stream, read_corrected, run_corrected
from .predictions import smooth_detections

TRANSCRIPTS = "camera_id bigint, segment_no bigint, frames bigint, detections bigint, transcript string"
ORDER = ["frame_no", "frame_id"]
#: Classes 0 to 23, without J, which is a movement.
LETTERS = "ABCDEFGHIKLMNOPQRSTUVWXY"


def letter(c: Column) -> Column:
    return F.substring(F.lit(LETTERS), c + 1, F.lit(1))


def transcribe(frames: DataFrame, warmup: int = 30, n: int = 10, min_n: int = 5, chunk_rows: int = 1_000_000) -> DataFrame:
    """One row per segment: its frames, detections and the letters shown, repeats in a row left out.

    A detection is a frame with a class of ``LETTERS`` after the first ``warmup`` frames of its camera.
    ``frames`` may hold ``done`` and ``skipped``: the segments and frames of the camera that came before.
    """
    if "done" not in frames.columns:
        frames = frames.withColumn("done", F.lit(0).cast("long")).withColumn("skipped", F.lit(0).cast("long"))
    # the frames that calibrate a camera are few, so they are found by a top-k and not by numbering all
    first = top_k_per_key(frames, ["camera_id"], [F.col(c) for c in ORDER], warmup, "_rank").where(F.col("_rank") + F.col("skipped") <= warmup)
    first = first.groupBy("camera_id").agg(F.max(F.struct(*ORDER)).alias("_warm"))
    f = join_by_stream(flags_before(frames, "camera_id", ORDER, "reset", chunk_rows), first, "camera_id", "left")
    f = f.withColumn("segment", F.struct("camera_id", (F.col("_flags") + F.col("done") + 1).alias("no")))
    detected = F.col("class").between(0, len(LETTERS) - 1) & (F.col("_warm").isNull() | (F.struct(*ORDER) > F.col("_warm")))
    f = materialize(f.select("segment", *ORDER, "class", "confidence", F.coalesce(detected, F.lit(False)).alias("detected")))
    sizes = f.groupBy("segment").agg(F.count("*").alias("frames"), F.count_if("detected").alias("detections"))

    d = smooth_detections(f.where("detected").drop("detected"), "segment", ORDER, n, min_n, chunk_rows)
    d = with_halo(chunk_streams(materialize(d.select("segment", *ORDER, "smoothed_class")), "segment", ORDER[0], chunk_rows), "segment", ORDER, 1)
    before = F.lag("smoothed_class").over(chunk_window("segment", ORDER))
    d = d.withColumn("_new", ~F.col("smoothed_class").eqNullSafe(before)).where(~F.col("_halo") & F.col("_new"))
    shown = F.array_sort(F.collect_list(F.struct(*ORDER, letter(F.col("smoothed_class")).alias("letter"))))
    texts = d.groupBy("segment").agg(F.array_join(shown["letter"], "").alias("transcript"))
    found = join_by_stream(sizes, texts, "segment", "left")
    return found.select("segment.camera_id", F.col("segment.no").cast("long").alias("segment_no"), "frames", "detections", F.coalesce("transcript", F.lit("")).alias("transcript"))


def stream_transcripts(frames: DataFrame, target: str, checkpoint: str, warmup: int = 30) -> None:
    """Store the frames that have arrived and the transcripts of their segments below ``target``."""

    def stretch(rows, starts):
        known = join_by_stream(rows, starts, "camera_id")
        place = F.struct(*ORDER)
        # begin behind the last reset before the new frames, or at the first frame if that is in the warm-up
        old = known.where("reset and frame_no < start").groupBy("camera_id").agg(F.max(place).alias("cut"), F.count("*").alias("done"))
        counts = join_by_stream(known, old, "camera_id").where(place <= F.col("cut")).groupBy("camera_id").agg(F.count("*").alias("skipped"))
        old = join_by_stream(old, counts, "camera_id").where(F.col("skipped") >= warmup)
        part = join_by_stream(known, old, "camera_id", "left").where(F.col("cut").isNull() | (place > F.col("cut")))
        part = part.drop("cut", "start").na.fill(0, ["done", "skipped"])
        starts = join_by_stream(starts.drop("start"), old, "camera_id", "left").select("camera_id", (F.coalesce("done", F.lit(0)) + 1).alias("start"))
        return transcribe(part, warmup).withColumn("at", F.col("segment_no")), starts

    columns = ["camera_id", *ORDER, "class", "confidence", "reset"]
    run_corrected(frames.select(*columns), "camera_id", F.col("frame_no"), stretch, target, checkpoint)


def stored_transcripts(spark: SparkSession, target: str) -> DataFrame:
    """Transcripts of all frames that have arrived."""
    return read_corrected(spark, target, "camera_id", TRANSCRIPTS)
