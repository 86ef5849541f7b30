"""Declarative data-quality checks graded pass, warn or error.

Row checks (not_null, not_empty_string, between, matches, length_between, expression_is_true)
and column checks (mean_between, not_constant, recency) become terms of one aggregate, so they read
their table once. All accepted_values checks share a second pass, which groups the refused values only;
unique and unique_combination group by their keys. NULL passes every value check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]


@dataclass(frozen=True)
class Check:
    """One check on a column (or a comma-joined column list for unique_combination).

    ``between`` leaves out the bounds themselves with ``strict``.

    kind: not_null, unique, unique_combination, accepted_values, not_empty_string, between,
    matches, length_between, mean_between, not_constant, recency, expression_is_true.
    ``warn_if``/``error_if`` grade the failure count (``> n``); by default any failure is an error.
    """

    column: str
    kind: str
    args: dict = field(default_factory=dict)
    severity: str = "error"
    warn_if: int | None = None
    error_if: int | None = None


def _row_condition(c: Check) -> Column | None:
    col = F.col(c.column) if c.kind not in ("unique_combination", "expression_is_true") else None
    a = c.args
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "not_empty_string":
        return F.trim(col) == ""
    if c.kind == "between":
        low, high = F.lit(a["min"]), F.lit(a["max"])
        inside = (col > low) & (col < high) if a.get("strict") else col.between(low, high)
        return col.isNotNull() & ~inside
    if c.kind == "matches":
        hit = col.rlike(r"\A(?:" + a["pattern"] + r")\z")
        return col.isNotNull() & (hit if a.get("negate") else ~hit)
    if c.kind == "length_between":
        n = F.length(col)
        return col.isNotNull() & ~n.between(a["min"], a["max"])
    if c.kind == "expression_is_true":
        return ~F.coalesce(F.expr(a["expression"]), F.lit(True))
    return None


def _aggregate_failure(c: Check, df: DataFrame) -> Column | None:
    a = c.args
    col = F.col(c.column) if c.kind != "unique_combination" else None
    if c.kind == "mean_between":
        m = F.avg(col)
        return F.when(m.isNotNull() & ~m.between(a["min"], a["max"]), 1).otherwise(0)
    if c.kind == "not_constant":
        return F.when(F.min(col).eqNullSafe(F.max(col)), 1).otherwise(0)
    if c.kind == "recency":
        is_text = df.schema[c.column].dataType.simpleString() == "string"
        newest = F.max(F.try_to_timestamp(col, F.lit(a.get("format", "yyyy-MM-dd HH:mm:ss"))) if is_text else col)
        cutoff = F.date_sub(F.to_date(F.lit(a["as_of"])), a["days"])
        return F.when(F.to_date(newest) < cutoff, 1).otherwise(0)
    return None


def grade(failures: Column, c: Check) -> Column:
    """pass / warn / error from the failure count and the check's thresholds."""
    err = c.error_if if c.error_if is not None else 0
    out = F.when(failures > err, F.lit("warn" if c.severity == "warn" else "error"))
    if c.warn_if is not None:
        out = out.when(failures > c.warn_if, F.lit("warn"))
    return out.otherwise(F.lit("pass"))


def _refused_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """(idx, failures): per accepted_values check, how many distinct values are not accepted."""
    refused = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        refused.append(F.when(~col.isin(*c.args["values"]), F.struct(F.lit(i).alias("idx"), col.cast("string").alias("value"))))
    found = df.select(F.explode(F.array_compact(F.array(*refused))).alias("r")).select("r.*").distinct().groupBy("idx").agg(F.count("*").alias("failures"))
    every = df.sparkSession.range(len(checks)).select(F.col("id").cast("int").alias("idx"))
    return every.join(found, "idx", "left").select("idx", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def run_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check."""
    spark = df.sparkSession
    fields = "idx int, place int, table_name string, column_name string, check_name string"
    single: list[tuple[int, Check, Column]] = []
    for place, c in enumerate(checks):
        cond = _row_condition(c)
        if cond is not None:
            single.append((place, c, F.count_if(cond)))
        else:
            agg = _aggregate_failure(c, df)
            if agg is not None:
                single.append((place, c, agg))
    parts: list[DataFrame] = []
    if single:
        row = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, _, expr) in enumerate(single)])
        stack = ", ".join(f"{i}, c{i}" for i in range(len(single)))
        long = row.selectExpr(f"stack({len(single)}, {stack}) as (idx, failures)")
        meta = spark.createDataFrame([(i, place, table, c.column, c.kind) for i, (place, c, _) in enumerate(single)], fields)
        parts.append(long.join(F.broadcast(meta), "idx"))
    listed = [(place, c) for place, c in enumerate(checks) if c.kind == "accepted_values"]
    if listed:
        meta = spark.createDataFrame([(i, place, table, c.column, c.kind) for i, (place, c) in enumerate(listed)], fields)
        parts.append(_refused_values(df, [c for _, c in listed]).join(F.broadcast(meta), "idx"))
    for place, c in enumerate(checks):
        if c.kind in ("unique", "unique_combination"):
            cols = [x.strip() for x in c.column.split(",")]
            g = df.groupBy(*cols).count()
            if c.kind == "unique":
                g = g.filter(F.col(cols[0]).isNotNull())
            n = g.filter(F.col("count") > 1).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(n.select(F.lit(-1).alias("idx"), F.lit(place).alias("place"), "failures", F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    graded = None
    for place, c in enumerate(checks):  # a column may have several checks of one kind
        cond, g = F.col("place") == place, grade(F.col("failures"), c)
        graded = F.when(cond, g) if graded is None else graded.when(cond, g)
    return out.select("table_name", "column_name", "check_name", "failures", graded.otherwise(F.lit("error")).alias("status"))


def type_checks(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, dict[str, str]]) -> DataFrame:
    """One row per column of each table: expected against stored type. Reads schemas only."""
    rows = []
    for name, df in tables.items():
        for f in df.schema.fields:
            actual = f.dataType.simpleString().lower()
            exp = expected.get(name, {}).get(f.name, "string")
            rows.append((name, f.name, exp, actual, 0 if exp == actual else 1, "pass" if exp == actual else "error"))
    return spark.createDataFrame(rows, "table_name string, column_name string, expected_type string, actual_type string, failures bigint, status string")
