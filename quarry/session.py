"""Session helpers: a UTC session with adaptive execution, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Times in the movie tables are epoch seconds and commerce times are wall-clock text, so every
    job assumes a UTC session; adaptive execution re-plans joins and coalesces small shuffles.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; calendar parts of epoch times depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints (``spark.checkpoint.dir``).

    Jobs that materialise tables write below this folder, which every executor can reach. A local
    session that names none uses the table warehouse (``spark.sql.warehouse.dir``); a cluster must
    name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry"
    return path.rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder below ``shared_dir`` for one run, so that results of earlier runs stay readable."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (for Arrow-batched pandas functions).

    The package is zipped once per session, written to the shared folder through the Hadoop file
    system (so any cluster storage works) and added with ``addPyFile``, which distributes it to
    every executor.
    """
    import hashlib
    import io
    import os
    import zipfile

    if spark.conf.get("spark.quarry.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(pkg_dir) for f in fs if f.endswith(".py"))
    digest = hashlib.sha1("".join(f + str(os.path.getmtime(f)) for f in files).encode()).hexdigest()[:12]
    out = f"{shared_dir(spark)}/_pyfiles/quarry-{digest}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for f in files:
                z.write(f, os.path.relpath(f, os.path.dirname(pkg_dir)))
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(buf.getvalue()))
        finally:
            stream.close()
    spark.sparkContext.addPyFile(path.toString())
    spark.conf.set("spark.quarry.shipped", "true")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have the shuffle files of every query made and run in this block deleted when the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and cut its lineage (reliable checkpoint).

    Used where one intermediate feeds several consumers in the same job, so it is neither
    recomputed per consumer nor lost with an executor. When the session has no checkpoint folder
    yet, one below ``shared_dir`` is set. Shuffle files of the computation are deleted at its end.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    with short_lived_shuffles(spark):
        return df.select("*").checkpoint(eager=True)  # the setting holds for frames made under it
