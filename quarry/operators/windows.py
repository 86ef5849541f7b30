"""Row-based moving averages, lag changes and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..session import materialize


def moving_avg(c: str, order: Sequence[Column], n: int, partition: Sequence[str] = ()) -> Column:
    """Mean over this row and the previous n-1 rows (rows, not calendar days)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(1 - n, 0)
    return F.avg(F.col(c)).over(w)


def lag_of(c: str, order: Sequence[Column], n: int = 1, partition: Sequence[str] = ()) -> Column:
    """Value n rows back, NULL where that row does not exist."""
    return F.lag(F.col(c), n).over(Window.partitionBy(*partition).orderBy(*order))


def pct_change(cur: Column, prev: Column, places: int = 2) -> Column:
    """100 x (cur - prev) / prev rounded; NULL when prev is NULL or 0."""
    return F.round(F.lit(100.0) * ratio(cur - prev, prev), places)


def rank_by(df: DataFrame, metrics: dict[str, Sequence[Column]]) -> DataFrame:
    """One gap-free global ranking per metric: name -> descending order with tie-breaks.

    Used on already-aggregated rows (days, genres, tags), where one partition is enough.
    """
    for name, order in metrics.items():
        df = df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return df


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Gap-free 1..n numbering in a total ``order`` without a single-partition window.

    Rows are range-partitioned on the order (Spark samples the bounds), numbered within each range,
    and shifted by the row counts of the ranges before it — a table of one row per range, broadcast.
    ``order`` must be total (append tie-breaks), so equal keys never straddle two ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored once: a second evaluation could sample other bounds
    r = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = r.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = r.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return local.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_local") + F.col("_off")).cast("int")).drop("_pid", "_local", "_off")


def rank_by_sized(df: DataFrame, key: str, metrics: dict[str, str]) -> DataFrame:
    """Add global ranks (name to column, highest first, ties by ``key``) to a table with one row per key.

    The table is stored once; each ranking moves only the key and its own column.
    """
    df = materialize(df)
    out = df
    for name, metric in metrics.items():
        ranked = global_row_number(df.select(key, metric), [F.col(metric).desc_nulls_last(), F.col(key).asc()], name)
        ranked = ranked.select(F.col(key).alias("_key"), name)
        out = out.join(ranked, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    return out
