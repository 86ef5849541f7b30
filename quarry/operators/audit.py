"""Audit and validity columns added to clean and mart tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Parameters of one run. ``as_of`` replaces every reading of the clock, so reruns agree."""

    as_of: str = "2025-01-01"
    run_id: str = "manual"

    @property
    def as_of_ts(self) -> Column:
        return F.to_timestamp(F.lit(self.as_of))

    @property
    def as_of_date(self) -> Column:
        return F.to_date(F.lit(self.as_of[:10]))


def with_audit(df: DataFrame, ctx: RunContext, loaded: str = "loaded_at") -> DataFrame:
    """Add load time, run id and run start (all taken from the run context)."""
    return df.withColumns(
        {loaded: ctx.as_of_ts, "run_id": F.lit(ctx.run_id), "run_started_at": F.lit(ctx.as_of + " 00:00:00")}
    )


def with_validity(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Type-1 validity columns: effective now, expiring 9999-12-31, current."""
    return df.withColumns(
        {
            "effective_date": ctx.as_of_ts,
            "expiration_date": F.to_timestamp(F.lit("9999-12-31 00:00:00")),
            "is_current": F.lit(True),
        }
    )
