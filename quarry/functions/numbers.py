"""Numeric expressions: safe ratios, percentages and compact display numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int | None = 2) -> Column:
    """100 x num / den, rounded half away from zero; NULL when the divisor is 0."""
    v = F.lit(100.0) * ratio(num, den)
    return F.round(v, places) if places is not None else v


def compact_number(n: Column) -> Column:
    """Integer count as a display number: 999, 1.2K, 3.4M, 5.6B.

    The tenth is rounded half up on the exact integer (1250 gives 1.3K, 999950 gives 1000.0K),
    computed in integers so no binary rounding creeps in.
    """
    n = n.cast("bigint")

    def scaled(div: int, suffix: str) -> Column:
        tenths = F.floor((n * 10 + F.lit(div // 2)) / F.lit(div)).cast("bigint")
        return F.concat(
            (tenths / 10).cast("bigint").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit(suffix)
        )

    return (
        F.when(n < 1000, n.cast("string"))
        .when(n < 1_000_000, scaled(1000, "K"))
        .when(n < 1_000_000_000, scaled(1_000_000, "M"))
        .otherwise(scaled(1_000_000_000, "B"))
    )


def compact_text(c: Column) -> Column:
    """``compact_number`` of a count given as text, with or without commas; other text stays as it is."""
    n = F.replace(c, F.lit(","), F.lit("")).try_cast("bigint")
    return F.when(n.isNull(), c).otherwise(compact_number(n))
