"""Folders of streaming runs, and streams over the files of a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Columns of stored camera frames.
CAMERA_SCHEMA = (
    "frame_id bigint, camera_id bigint, frame_no bigint, captured_at timestamp, class int, confidence double, reset boolean, label int, pixels array<int>"
)


def fresh_run_dir(spark: SparkSession, base: str, name: str) -> str:
    """A new folder name for one streaming run (sink and checkpoint) under ``base``."""
    return f"{base.rstrip('/')}/streams/{name}/{uuid.uuid4().hex}"


def read_files_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder of arriving files, or a single file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single file: a one-character glob makes the file source list it under its folder.
        path = path[:-1] + "[" + path[-1] + "]"
    return r.parquet(path)
