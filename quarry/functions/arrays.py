"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_pairs(arr: Column) -> Column:
    """All pairs of positions i < j of an array as structs (a, b) with a <= b, in position order.

    Built inside each row with ``transform`` over index sequences, so pairing needs no self-join
    and no shuffle; a value listed twice pairs with itself, and a pair met twice appears twice.
    """
    n = F.size(arr)
    idx = F.sequence(F.lit(0), n - 2)

    def pairs_from(i):
        rest = F.sequence(i + 1, n - 1)
        return F.transform(rest, lambda j: F.struct(F.least(F.get(arr, i), F.get(arr, j)).alias("a"), F.greatest(F.get(arr, i), F.get(arr, j)).alias("b")))

    return F.when(n >= 2, F.flatten(F.transform(idx, pairs_from))).otherwise(F.array().cast("array<struct<a:string,b:string>>"))
