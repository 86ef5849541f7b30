import os

from pyspark.sql import functions as F

from quarry.sources import storage as S


def test_ingest_reports_and_skips_unreadable_files(spark, tmp_path):
    good = str(tmp_path / "in" / "ratings.parquet")
    spark.createDataFrame([(1, 2, 3.5, 10, None, "f", "b")] * 3, S.RAW_SCHEMAS["ratings"]).write.parquet(good)
    bad = str(tmp_path / "in" / "movies.parquet")
    spark.createDataFrame([("x", "y")], "movieId string, title string").write.parquet(bad)
    missing = str(tmp_path / "in" / "tags.parquet")
    out = str(tmp_path / "raw")
    st = {r.table_name: r for r in S.ingest_files(spark, {"ratings": good, "movies": bad, "tags": missing}, out).collect()}
    assert (st["bronze_ratings"].rows_loaded, st["bronze_ratings"].status) == (3, "SUCCESS")
    assert st["bronze_movies"].status == "FAILED" and st["bronze_tags"].rows_loaded == 0
    again = {r.table_name: r.rows_loaded for r in S.ingest_files(spark, {"ratings": good}, out, naming=S.upper_name, mode="append").collect()}
    S.ingest_files(spark, {"ratings": good}, out, naming=S.upper_name, mode="append").collect()
    assert again == {"RATINGS": 3} and spark.read.parquet(out + "/RATINGS").count() == 6
    assert spark.read.parquet(out + "/bronze_ratings").count() == 3


def test_lineage_added_where_absent(spark, tmp_path):
    p = str(tmp_path / "x.parquet")
    spark.createDataFrame([(1,)], "a bigint").write.parquet(p)
    df = S.with_lineage(spark.read.parquet(p), "2025-01-01", "bucket")
    r = df.first()
    assert r._source_bucket == "bucket" and r._source_file.endswith(".parquet") and r._ingestion_timestamp is not None


def test_export_compacts_and_keeps_types(spark, tmp_path):
    df = spark.createDataFrame([(i, [f"g{i}", "x"], None if i % 3 else "n") for i in range(50)], "id bigint, tags array<string>, note string").repartition(5)
    res = {r.table_name: r for r in S.export_parquet(spark, {"t": df}, str(tmp_path / "exp"), n_files=2).collect()}
    assert (res["t"].row_count, res["t"].file_count) == (50, 2)
    back = spark.read.parquet(str(tmp_path / "exp" / "t"))
    assert back.schema == df.schema and back.exceptAll(df).count() == 0
    assert sorted(os.listdir(tmp_path / "exp")) == ["t"]


def test_promote_drops_lineage_and_prefix(spark, tmp_path):
    p = str(tmp_path / "r.parquet")
    spark.createDataFrame([(1, 2.0, None, "f", "b")] * 2, "userId bigint, rating double, _ingestion_timestamp timestamp, _source_file string, _source_bucket string").write.parquet(p)
    r = S.promote_tables(spark, {"bronze_r": p}, database="promote_test", location_root=str(tmp_path / "cat")).first()
    assert (r.table_name, r.column_names, r.row_count) == ("r", ["userId", "rating"], 2)
    assert spark.table("promote_test.r").count() == 2


def test_schema_drift_reads_every_file(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id bigint, v string").coalesce(1).write.mode("append").parquet(folder)
    spark.createDataFrame([(1.5, "b", 3)], "id double, v string, extra int").coalesce(1).write.mode("append").parquet(folder)
    d = {r.column_name: r for r in S.schema_drift(spark, {"t": folder}).collect()}
    assert d["id"].types == ["bigint", "double"] and d["id"].drift
    assert d["v"].types == ["string"] and not d["v"].drift and d["v"].file_count == 2
    assert d["extra"].file_count == 1


def test_table_profile_counts_rows_and_bytes(spark, tmp_path):
    p = str(tmp_path / "p")
    spark.createDataFrame([(i, str(i)) for i in range(30)], "a bigint, b string").repartition(3).write.parquet(p)
    r = S.table_profile(spark, {"p": p}).first()
    assert (r.row_count, r.column_count, r.column_names) == (30, 2, ["a", "b"])
    assert r.size_bytes == sum(os.path.getsize(os.path.join(p, f)) for f in os.listdir(p) if f.endswith(".parquet"))


def test_csv_report_round_trip(spark, tmp_path):
    # Made-up review text with a comma, quotes and a line break.
    df = spark.createDataFrame([("r1", 'said "hi",\nthen left', None), ("r2", None, "ok")], "id string, msg string, title string")
    path = str(tmp_path / "rep")
    S.export_report(df, path)
    back = {r.id: r for r in S.read_report(spark, path).collect()}
    assert back["r1"].msg == 'said "hi",\nthen left' and back["r1"].title == "N/A" and back["r2"].msg == "N/A"
    heads = {open(os.path.join(path, f), encoding="utf-8").readline().strip() for f in os.listdir(path) if f.endswith(".csv")}
    assert heads == {"id,msg,title"}


def test_write_partitioned_layout(spark, tmp_path):
    df = spark.createDataFrame([(i, i % 3, i % 7) for i in range(40)], "id bigint, part int, k int")
    path = str(tmp_path / "w")
    S.write_partitioned(df, path, ["part"], ["k"])
    assert {d for d in os.listdir(path) if d.startswith("part=")} == {"part=0", "part=1", "part=2"}
    assert spark.read.parquet(path).filter(F.col("part") == 1).count() == len([i for i in range(40) if i % 3 == 1])
