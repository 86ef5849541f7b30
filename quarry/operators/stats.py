"""Quantile fences, group imputation, clamping and one-row aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quartiles(df: DataFrame, col: str) -> DataFrame:
    """One row (q1, q3): exact interpolated quartiles of the non-NULL values.

    ``percentile`` merges per-task value→count maps, so its memory is bounded by the number of
    distinct values (two-place money and whole days keep that small), not by the row count.
    """
    return df.agg(
        F.percentile(F.col(col), F.lit(0.25)).alias("q1"),
        F.percentile(F.col(col), F.lit(0.75)).alias("q3"),
    )


def iqr_fences(q: DataFrame, k: float = 1.5) -> DataFrame:
    """Add inclusive fences Q1 - k·IQR and Q3 + k·IQR to a one-row quartile frame."""
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * iqr
    )


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate on every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(scalars))


def iqr_filter(df: DataFrame, col: str, k: float = 1.5, basis: DataFrame | None = None) -> DataFrame:
    """Keep rows whose value lies inside the inclusive IQR fences.

    ``basis`` is the frame the quartiles come from (default ``df``), so a caller can take the
    quartiles before other filters, as the clean payment and order rules require.
    """
    fences = iqr_fences(quartiles(basis if basis is not None else df, col))
    return (
        attach_scalars(df, fences.select("lower_fence", "upper_fence"))
        .filter(F.col(col).between(F.col("lower_fence"), F.col("upper_fence")))
        .drop("lower_fence", "upper_fence")
    )


def impute_by_group(df: DataFrame, cols: Sequence[str], group: str, complete: Column | None = None) -> DataFrame:
    """Value, else its group mean, else the global mean of non-NULL values.

    Group means use only rows where ``complete`` holds; both aggregates are small (one row per
    group, one row overall) and are joined back by broadcast.
    """
    basis = df.filter(complete) if complete is not None else df
    gm = basis.groupBy(group).agg(*[F.avg(c).alias(f"__g_{c}") for c in cols])
    om = df.agg(*[F.avg(c).alias(f"__o_{c}") for c in cols])
    out = df.join(gm, on=group, how="left").crossJoin(F.broadcast(om))
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__g_{c}"), F.col(f"__o_{c}")))
    return out.drop(*[f"__g_{c}" for c in cols], *[f"__o_{c}" for c in cols])


def clamp(c: Column, lo=None, hi=None, lo_value=None, hi_value=None) -> Column:
    """Cap a value: below ``lo`` gives ``lo_value`` (default lo), above ``hi`` gives ``hi_value``; NULL stays NULL."""
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(lo if lo_value is None else lo_value)).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi if hi_value is None else hi_value)).otherwise(out)
    return out


def exact_quantile(df: DataFrame, col: str, p: float, accuracy: int = 10000) -> float | None:
    """Exact interpolated quantile (as ``percentile``) of a column whose distinct values may be many.

    ``percentile`` keeps every distinct value in one map; here a bounded sketch
    (``percentile_approx``) brackets the two ranks needed, and only the distinct values inside the
    bracket are ranked, each with its row count. So a value that many rows share is one row there.
    A bracket that misses a rank is widened.
    """
    s = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()).persist()
    try:
        return _bracketed_quantile(s, p, accuracy)
    finally:
        s.unpersist()


def _bracketed_quantile(s: DataFrame, p: float, accuracy: int) -> float | None:
    n, eps = s.count(), 2.0 / accuracy
    if not n:
        return None
    h = (n - 1) * p
    lo, hi = int(h // 1), int(-(-h // 1))
    while True:
        a, b = s.agg(
            F.percentile_approx("v", p - eps, accuracy) if p > eps else F.min("v"),
            F.percentile_approx("v", p + eps, accuracy) if p + eps < 1 else F.max("v"),
        ).first()
        inside = F.col("v").between(a, b)
        below, m = s.agg(F.count_if(F.col("v") < a), F.count_if(inside)).first()
        if below <= lo and hi < below + m:
            break
        eps *= 4
    values = s.filter(inside).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)) + F.lit(below)
    x, y = values.select("v", upto.alias("upto")).agg(*(F.min(F.when(F.col("upto") > rank, F.col("v"))) for rank in (lo, hi))).first()
    return x + (h - lo) * (y - x)
