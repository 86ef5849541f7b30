"""Values and sizes that once went wrong: ranks over ranges, quoted words, line ends, oversized payments."""

from pyspark.sql import functions as F

from quarry.functions.lenient_json import parse_object, parse_status
from quarry.operators.checks import Check, run_checks
from quarry.operators.windows import rank_by_sized
from quarry.plans.commerce.clean import payment_candidates, silver_sellers
from quarry.sources import storage


def test_ranks_over_ranges_have_no_gaps(spark):
    n = 3_000_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("h"))
    r = rank_by_sized(df, "id", {"rank": "h"})
    got = r.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count("*")).first()
    assert tuple(got) == (1, n, n, n)


def test_quoted_words_stay_as_written(spark):
    texts = ['{"a": "A True leader, None better"}', "{'a': 'None at all', 'b': None, 'c': True}", '\n{"k": 2}\n', "\t", '{"k": 3} junk', "[]", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.select(parse_status(F.col("t")).alias("s"), parse_object(F.col("t"), "a string, b string").alias("o")).collect()
    assert [r.s for r in got] == ["parsed", "parsed", "parsed", "no_data", "invalid", "no_data", "no_data"]
    assert got[0].o.a == "A True leader, None better" and got[1].o.a == "None at all" and got[1].o.b is None


def test_reports_keep_line_ends(spark, tmp_path):
    df = spark.createDataFrame([(1, "Great\n"), (2, ' "quoted" ')], "i int, t string")
    storage.export_report(df, str(tmp_path / "r"))
    assert {r.t for r in storage.read_report(spark, str(tmp_path / "r")).collect()} == {"Great\n", ' "quoted" '}


def test_lineage_is_added_where_a_file_lacks_it(spark, tmp_path):
    spark.createDataFrame([(1, "a", "Drama")], "movieId long, title string, genres string").write.parquet(str(tmp_path / "movies"))
    storage.ingest_files(spark, {"movies": str(tmp_path / "movies")}, str(tmp_path / "out"), naming=lambda p: "m", lineage=("2025-01-01 00:00:00", "bucket"))
    r = spark.read.parquet(str(tmp_path / "out" / "m")).first()
    assert r._source_bucket == "bucket" and r._ingestion_timestamp is not None and "movies" in r._source_file


def test_patterns_match_whole_values(spark):
    df = spark.createDataFrame([("SP",), ("SP\n",), (None,)], "s string")
    r = run_checks(df, "t", [Check("s", "matches", {"pattern": "[A-Z]{2}"})]).first()
    assert r.failures == 1


def test_an_oversized_payment_keeps_its_value(spark):
    df = spark.createDataFrame([("o", 1, "boleto", 1, 250_000_000.0)], "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double")
    assert payment_candidates(df).first().payment_value == 250_000_000.0


def test_a_seller_without_a_state_does_not_take_a_zip(spark):
    df = spark.createDataFrame([("a", 1234, "x", None), ("b", 1234, "y", "SP")], "seller_id string, seller_zip_code_prefix long, seller_city string, seller_state string")
    assert [r.seller_id for r in silver_sellers(df).collect()] == ["b"]
