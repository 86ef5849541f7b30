"""Keep one row per key under a preference order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """First row per key under ``order`` (append tie-break columns for a total order).

    Planned as ``row_number() == 1``, which Spark turns into a WindowGroupLimit: each task keeps
    only its best row per key before the shuffle, so a hot key sends one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = rank_col or "__rn"
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1)
    return out if rank_col else out.drop(rn)


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` best rows per key, numbered 1..k (partial top-k runs before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
