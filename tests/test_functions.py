from pyspark.sql import functions as F
from quarry.functions.keys import fingerprint64, md5_key
from quarry.functions.numbers import compact_number
from quarry.functions.text import canonicalize, normalize_text, trim_ws


def test_compact_number_rounds_half_up_on_integers(spark):
    df = spark.createDataFrame([(n,) for n in (0, 999, 1000, 1250, 1249, 999950, 1_000_000, 1_250_000, 2_000_000_000)], "n bigint")
    got = [r[0] for r in df.select(compact_number(F.col("n"))).collect()]
    assert got == ["0", "999", "1.0K", "1.3K", "1.2K", "1000.0K", "1.0M", "1.3M", "2.0B"]


def test_keys_are_stable_and_null_aware(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, 2, 4), (1, None, 3)], "a bigint, b bigint, c bigint")
    rows = df.select(fingerprint64(F.col("a"), F.col("b"), F.col("c")).alias("k"), md5_key(F.col("a"), F.col("b")).alias("m")).collect()
    assert rows[0].k != rows[1].k and rows[0].k is not None
    assert rows[2].k is None
    assert rows[0].m == rows[1].m and len(rows[0].m) == 32
    import hashlib

    assert rows[0].m == hashlib.md5(b"1-2").hexdigest()


def test_text_helpers(spark):
    df = spark.createDataFrame([("\t Sáo  Paulo \n",), ("  CARD ",), (None,)], "s string")
    r = df.select(trim_ws(F.col("s")).alias("t"), normalize_text(F.col("s")).alias("n"), canonicalize(F.col("s"), {"credit_card": ("card",)}).alias("c")).collect()
    assert r[0].t == "Sáo  Paulo" and r[0].n == "sao paulo"
    assert r[1].c == "credit_card"
    assert r[2].t is None


def test_compact_text_reads_commas_and_keeps_other_text(spark):
    from quarry.functions.numbers import compact_text

    df = spark.createDataFrame([("1,250",), ("3400000",), ("12",), ("many",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(compact_text(df.c)).collect()] == ["1.3K", "3.4M", "12", "many", "", None]


def test_text_of_white_space_alone_is_missing(spark):
    from quarry.functions.text import null_sentinels

    df = spark.createDataFrame([("\t \n",), (" N/A ",), (" a\n",)], "c string")
    assert [r[0] for r in df.select(null_sentinels(df.c)).collect()] == [None, None, "a\n"]


def test_checks_count_distinct_refused_values_and_strict_bounds(spark):
    from quarry.operators.checks import Check, run_checks

    rows = [(1, "a", "x", None), (5, "b", "x", "no time"), (3, "c", None, None), (None, "c", "x", None), (5, None, "x", None)]
    checks = [
        Check("n", "between", {"min": 1, "max": 5, "strict": True}), Check("a", "accepted_values", {"values": ["a"]}), Check("b", "accepted_values", {"values": ["x"]}),
        Check("b", "not_constant"), Check("a", "not_constant"), Check("t", "recency", {"days": 10, "as_of": "2025-01-01"}),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in run_checks(spark.createDataFrame(rows, "n int, a string, b string, t string"), "t", checks).collect()}
    assert got == {
        ("n", "between"): (3, "error"), ("a", "accepted_values"): (2, "error"), ("b", "accepted_values"): (0, "pass"),
        ("b", "not_constant"): (1, "error"), ("a", "not_constant"): (0, "pass"), ("t", "recency"): (0, "pass"),
    }
