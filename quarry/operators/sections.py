"""Stacking tables of unlike columns under a column that names each row's section."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sections(frames: dict[str, DataFrame], section_col: str = "section") -> DataFrame:
    """All rows of ``frames`` (section name to table); columns that a table lacks are NULL on its rows."""
    named = [df.withColumn(section_col, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
