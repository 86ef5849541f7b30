"""Data-quality checks over made-up rows."""

from quarry.operators.checks import Check, run_checks, type_checks


def test_each_check_counts_its_failures_and_lets_nulls_pass(spark):
    rows = [("  ", 1.0, "2024-12-30 10:00:00", 5, "abc"), ("x", 3.0, "no date", 5, "ab"), (None, None, None, 5, None)]
    df = spark.createDataFrame(rows, "t string, n double, d string, k int, s string").selectExpr("*", "d as late", "cast(null as int) as nothing")
    checks = [
        Check("t", "not_empty_string", warn_if=0, error_if=1),
        Check("s", "length_between", {"min": 3, "max": 5}, severity="warn"),
        Check("n", "expression_is_true", {"expression": "n < 2"}),
        Check("n", "mean_between", {"min": 1, "max": 1.5}),
        Check("s", "not_constant"), Check("k", "not_constant"), Check("nothing", "not_constant"),
        Check("d", "recency", {"as_of": "2025-01-01", "days": 2}), Check("late", "recency", {"as_of": "2025-01-01", "days": 1}),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in run_checks(df, "made_up", checks).collect()}
    assert got == {
        ("t", "not_empty_string"): (1, "warn"), ("s", "length_between"): (1, "warn"), ("n", "expression_is_true"): (1, "error"), ("n", "mean_between"): (1, "error"),
        ("s", "not_constant"): (0, "pass"), ("k", "not_constant"): (1, "error"), ("nothing", "not_constant"): (1, "error"),
        ("d", "recency"): (0, "pass"), ("late", "recency"): (1, "error"),
    }
    types = {r.column_name: (r.expected_type, r.actual_type, r.status) for r in type_checks(spark, {"made_up": df.select("t", "n", "k")}, {"made_up": {"n": "double", "k": "bigint"}}).collect()}
    assert types == {"t": ("string", "string", "pass"), "n": ("double", "double", "pass"), "k": ("bigint", "int", "error")}


def test_checks_of_one_kind_on_one_column_keep_their_own_grades(spark):
    df = spark.createDataFrame([(1,), (9,), (9,)], "n int")
    checks = [Check("n", "between", {"min": 0, "max": 5}, severity="warn"), Check("n", "between", {"min": 2, "max": 9}), Check("n", "unique", severity="warn"), Check("n", "accepted_values", {"values": [1]})]
    got = sorted((r.check_name, r.failures, r.status) for r in run_checks(df, "made_up", checks).collect())
    assert got == [("accepted_values", 1, "error"), ("between", 1, "error"), ("between", 2, "warn"), ("unique", 1, "warn")]
