"""Date and time expressions that do not depend on the session time zone where it matters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_of_epoch(as_of: str) -> int:
    """Epoch seconds of an ISO date or date-time taken as UTC."""
    d = dt.datetime.fromisoformat(as_of)
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return int((d - EPOCH).total_seconds())


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, computed arithmetically (no time-zone lookup)."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def date_key(d: Column) -> Column:
    """Date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def parse_ntz(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strictly parse wall-clock text as timestamp_ntz; anything else (e.g. Feb 30) gives NULL."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def day_diff(later: Column, earlier: Column) -> Column:
    """Calendar-date boundaries crossed from ``earlier`` to ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def hour_diff(later: Column, earlier: Column) -> Column:
    """Hour boundaries crossed: both truncated to the hour, then subtracted."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", earlier), F.date_trunc("hour", later))


def sunday_week(d: Column) -> Column:
    """Week of the year numbered from Sunday, 0 to 53 (the ``%U`` convention)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")
