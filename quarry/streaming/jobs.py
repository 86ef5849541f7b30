"""Streaming jobs over stored tables: each takes (spark, root), runs its stream over the files
present, and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir, use_utc
from ..sources.storage import RAW_SCHEMAS
from ..sources.tables import table_path
from . import arrival as A
from . import rates as R
from . import transcripts as T
from .runner import CAMERA_SCHEMA, fresh_run_dir, read_files_stream

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def rolling_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rolling event rate per user, computed by a stream over the events files."""
    use_utc(spark)
    run = fresh_run_dir(spark, shared_dir(spark), "rolling_rate")
    stream = read_files_stream(spark, table_path(root, "events"), EVENTS_SCHEMA)
    R.stream_rolling_rate(stream, f"{run}/out", f"{run}/checkpoint")
    return R.stored_rolling_rate(spark, f"{run}/out")


def ratings_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings built by the arrival stream over the ratings files."""
    use_utc(spark)
    run = fresh_run_dir(spark, shared_dir(spark), "ratings_arrival")
    stream = read_files_stream(spark, table_path(root, "ratings"), RAW_SCHEMAS["ratings"])
    A.ingest_ratings(stream, f"{run}/clean", f"{run}/checkpoint")
    return A.clean_ratings_table(spark, f"{run}/clean")


def camera_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """The letters shown to each camera between resets, from the stream of its frames."""
    run = fresh_run_dir(spark, shared_dir(spark), "transcripts")
    stream = read_files_stream(spark, table_path(root, "camera_frames"), CAMERA_SCHEMA)
    T.stream_transcripts(stream, f"{run}/out", f"{run}/checkpoint")
    return T.stored_transcripts(spark, f"{run}/out")
