"""Per-stream results that stay right when rows arrive in any order.

Every micro-batch stores its rows, finds for each stream it touches the earliest new row, and computes the
results from there on again, from all rows stored so far. Results are never changed in place: a batch adds
the recomputed stretch together with where it starts, and a reader leaves out what a later batch has
recomputed. All files are added, none replaced. A batch counts once its commit record is written, so a
batch that a restart repeats takes the place of its first attempt.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMITS = "batch long, place string, at long"


class BatchStore:
    """Tables below ``path`` that grow by whole batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.commits = f"{self.path}/commits"

    def new_place(self) -> str:
        return uuid.uuid4().hex

    def write(self, place: str, table: str, rows: DataFrame) -> DataFrame:
        """Store the rows of one batch and read them back."""
        path = f"{self.path}/{place}/{table}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, batch: int, place: str) -> None:
        self.spark.createDataFrame([(batch, place, time.time_ns())], COMMITS).coalesce(1).write.mode("append").parquet(self.commits)

    def read(self, table: str, schema, before: int | None = None) -> DataFrame:
        """Rows of all committed batches (of those before a given one), one attempt each."""
        jvm = self.spark.sparkContext._jvm
        commits = jvm.org.apache.hadoop.fs.Path(self.commits)
        places = []
        if commits.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(commits):
            found = self.spark.read.schema(COMMITS).parquet(self.commits).groupBy("batch").agg(F.max_by("place", "at").alias("place"))
            places = [f"{self.path}/{r.place}/{table}" for r in found.collect() if before is None or r.batch < before]
        return self.spark.read.schema(schema).parquet(*places) if places else self.spark.createDataFrame([], schema)


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def join_by_stream(rows: DataFrame, per_stream: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join one-row-per-stream values; a null key is a stream too."""
    other = per_stream.withColumnRenamed(key, "_key")
    return rows.join(other, same(rows[key], other["_key"]), how).drop("_key")


Stretch = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def run_corrected(stream: DataFrame, key: str, position: Column, stretch: Stretch, target: str, checkpoint: str) -> None:
    """Process all files of ``stream`` that are there now, then stop.

    ``stretch(rows, starts)`` gets all stored rows and, per touched stream, the least ``position`` of its
    new rows as ``start``. It returns results with their place in the stream (``at``, a long), and per
    stream the least ``at`` from which they replace earlier ones (``start``).
    """

    def correct(rows: DataFrame, batch: int) -> None:
        store = BatchStore(rows.sparkSession, target)
        place = store.new_place()
        new = store.write(place, "rows", rows)
        starts = new.groupBy(key).agg(F.min(position).alias("start"))
        known = store.read("rows", rows.schema, before=batch).unionByName(new)
        results, starts = stretch(known, starts)
        store.write(place, "starts", starts.select(key, F.col("start").cast("long"), F.lit(batch).cast("long").alias("batch")))
        store.write(place, "results", results.withColumn("batch", F.lit(batch).cast("long")))
        store.commit(batch, place)

    query = stream.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_corrected(spark: SparkSession, target: str, key: str, schema: str) -> DataFrame:
    """The newest results: the columns ``schema``, which hold ``key``."""
    store = BatchStore(spark, target)
    results = store.read("results", f"{schema}, at long, batch long")
    kind = results.schema[key].dataType.simpleString()
    starts = store.read("starts", f"{key} {kind}, start long, batch long")
    later = Window.partitionBy(key).orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    ends = starts.select(F.col(key).alias("_key"), F.col("batch").alias("_batch"), F.min("start").over(later).alias("_end"))
    current = results.join(ends, same(results[key], ends["_key"]) & (results["batch"] == ends["_batch"]))
    return current.where("_end is null or at < _end").drop("_key", "_batch", "_end", "at", "batch")


def time_position(ts: str) -> Column:
    """Microseconds of a time; rows without one come first."""
    return F.coalesce(F.unix_micros(F.col(ts).cast("timestamp_ntz").cast("timestamp")), F.lit(-(1 << 63)).cast("long"))
