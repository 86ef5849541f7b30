"""Surrogate keys.

Keys are computed from the text of the key columns joined by '-':
  * ``md5_key`` gives the 32-hex lower-case MD5 string used by the commerce star schema;
  * ``fingerprint64`` gives a 64-bit integer: the first 15 hex digits of that MD5 read as a number,
    so equal text gives equal keys and any engine with MD5 can recompute it.
Both run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"


def key_text(*cols: Column, null_safe: bool = False) -> Column:
    """'-'-joined text of the columns. NULL if any part is NULL, unless ``null_safe`` substitutes a token."""
    parts = [c.cast("string") for c in cols]
    if null_safe:
        parts = [F.coalesce(p, F.lit(NULL_TOKEN)) for p in parts]
    joined = parts[0]
    for p in parts[1:]:
        joined = F.concat(joined, F.lit("-"), p)
    return joined


def md5_key(*cols: Column) -> Column:
    """32-hex MD5 of the '-'-joined key text; a NULL part is hashed as a fixed token."""
    return F.md5(key_text(*cols, null_safe=True))


def fingerprint64(*cols: Column) -> Column:
    """64-bit integer fingerprint of the '-'-joined key text; NULL when any part is NULL."""
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")
