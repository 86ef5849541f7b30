"""Ordered threshold and list bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(c: Column, rules: Sequence[tuple], default, op: str = ">=") -> Column:
    """Label by the first rule that holds, tested in order; NULL input falls to ``default``.

    ``rules`` are (threshold, label) pairs compared with ``op`` ('>=', '>', '<=', '<'), or
    (tuple_of_values, label) pairs tested with ``isin``.
    """
    out = None
    for test, label in rules:
        if isinstance(test, (tuple, list, set, frozenset)):
            cond = c.isin(*test)
        elif op == ">=":
            cond = c >= test
        elif op == ">":
            cond = c > test
        elif op == "<=":
            cond = c <= test
        elif op == "<":
            cond = c < test
        else:
            raise ValueError(op)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def when_chain(pairs: Sequence[tuple[Column, object]], default) -> Column:
    """CASE WHEN over (condition, value) pairs in order, else ``default``."""
    out = None
    for cond, val in pairs:
        v = val if isinstance(val, Column) else F.lit(val)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))
