"""Ingest on file arrival: newly arrived ratings are merged into the clean ratings table exactly once.

The table is split into buckets by key. A micro-batch reads only the buckets that its rows fall into, keeps
the highest rating of each (user, movie, time) seen so far, and writes these buckets anew; an index says
which batch holds the current files of each bucket. Valid ratings and refused ones lie in folders of their
own: a refused rating still outranks lower ones that arrive later. So the table is the same as if all files
were cleaned at once, whatever the order of arrival, the batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import RunContext
from ..plans.movies.clean import is_valid_rating
from .corrections import BatchStore

KEYS = ("userId", "movieId", "timestamp")
STORED = "userId bigint, movieId bigint, timestamp bigint, rating double"
INDEX = "bucket int, kept boolean, batch bigint, place string"


def _current(store: BatchStore, before: int | None = None) -> list:
    """Folders that hold the newest version of each bucket: one row per bucket and validity."""
    index = store.read("index", INDEX, before)
    newest = index.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return index.join(newest, ["bucket", "batch"]).collect()  # two rows a bucket at most


def _read(store: BatchStore, places: list) -> DataFrame:
    paths = [f"{store.path}/{r.place}/ratings/bucket={r.bucket}/kept={str(r.kept).lower()}" for r in places]
    return store.spark.read.schema(STORED).parquet(*paths) if paths else store.spark.createDataFrame([], STORED)


def ingest_ratings(stream: DataFrame, target: str, checkpoint: str, buckets: int = 64, ctx: RunContext = RunContext()) -> None:
    """Merge all ratings files that are there now into the table below ``target``, then stop.

    ``buckets`` must stay the same for a table; choose it so that a bucket holds some hundred megabytes.
    """

    def merge(rows: DataFrame, batch: int) -> None:
        store = BatchStore(rows.sparkSession, target)
        place = store.new_place()
        bucket = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int").alias("bucket")
        new = store.write(place, "arrived", rows.groupBy(*KEYS).agg(F.max("rating").alias("rating")).select("*", bucket))
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        old = _read(store, [r for r in _current(store, before=batch) if r.bucket in touched]).select("*", bucket)
        top = old.unionByName(new).groupBy("bucket", *KEYS).agg(F.max("rating").alias("rating")).withColumn("kept", is_valid_rating(ctx))
        path = f"{store.path}/{place}/ratings"
        top.repartition("bucket").write.partitionBy("bucket", "kept").parquet(path)
        if touched:
            written = store.spark.read.schema(f"{STORED}, bucket int, kept boolean").parquet(path).select("bucket", "kept").distinct()
            store.write(place, "index", written.select("*", F.lit(batch).cast("long").alias("batch"), F.lit(place).alias("place")))
            store.commit(batch, place)

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def clean_ratings_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored clean ratings."""
    store = BatchStore(spark, target)
    kept = _read(store, [r for r in _current(store) if r.kept])
    return kept.select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), F.col("rating").cast("decimal(38,9)").alias("rating"), F.col("timestamp").alias("timestamp_unix")
    )
