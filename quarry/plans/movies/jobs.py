"""Movie jobs over a folder of raw tables: each function takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.audit import RunContext
from ...session import materialize, new_dir, shared_dir, short_lived_shuffles, use_utc
from ...sources import storage as S
from ...sources.tables import read_table, table_path
from . import analytics as A
from . import clean as C
from . import marts as M
from . import recommend as R
from . import views as V

CTX = RunContext()


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_movies(_raw(spark, root, "movies"), CTX)


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_ratings(_raw(spark, root, "ratings"), CTX)


def quarantine_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Write clean ratings and refused ones to tables of their own; return the refused ones."""
    raw, path = _raw(spark, root, "ratings"), new_dir(spark, "warehouse/movies/rating_load")
    C.silver_ratings(raw, CTX).write.parquet(f"{path}/clean")
    C.refused_ratings(raw, CTX).write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    return C.valid_ratings(_raw(spark, root, "ratings"), CTX)


def clean_tags(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_tags(_raw(spark, root, "tags"), CTX)


def clean_links(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_links(_raw(spark, root, "links"), CTX)


def clean_genome_tags(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_genome_tags(_raw(spark, root, "genome_tags"), CTX)


def clean_genome_scores(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_genome_scores(_raw(spark, root, "genome_scores"), CTX)


def genre_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_genres(clean_movies(spark, root), CTX)


def movie_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_movies(clean_movies(spark, root), clean_links(spark, root), CTX)


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_users(clean_ratings(spark, root), CTX)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return M.dim_date(spark, CTX)


def rating_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.fact_ratings(clean_ratings(spark, root), CTX)


def user_tag_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.fact_user_tags(clean_tags(spark, root), CTX)


def genome_score_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.fact_genome_scores(clean_genome_scores(spark, root), clean_genome_tags(spark, root), CTX)


def _fact_dir(spark: SparkSession, name: str) -> str:
    return new_dir(spark, f"warehouse/movies/{name}")


def write_rating_fact(fact: DataFrame, path: str) -> None:
    """Rating fact partitioned by rating month, files clustered on user and movie."""
    S.write_partitioned(fact.withColumn("rating_month_start", F.trunc("rating_date", "month")), path, ["rating_month_start"], ["user_id", "movie_id"])


def write_tag_fact(fact: DataFrame, path: str) -> None:
    """Tag-event fact partitioned by tag date."""
    S.write_partitioned(fact, path, ["tagged_date"], ["user_id", "movie_id"])


def write_genome_fact(fact: DataFrame, path: str, step: int = 10000) -> None:
    """Genome-score fact partitioned by an integer range of movie ids, clustered on (movie, tag)."""
    rng = (F.floor(F.col("movie_id") / step) * step).cast("bigint")
    S.write_partitioned(fact.withColumn("movie_id_range", rng), path, ["movie_id_range"], ["movie_id", "tag_id"])


def rating_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the rating fact (partitioned by month) and return the stored table."""
    fact = rating_fact(spark, root)
    path = _fact_dir(spark, "fact_ratings")
    write_rating_fact(fact, path)
    return spark.read.parquet(path).select(*fact.columns)


def user_tag_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the tag-event fact (partitioned by tag date) and return the stored table."""
    fact = user_tag_fact(spark, root)
    path = _fact_dir(spark, "fact_user_tags")
    write_tag_fact(fact, path)
    return spark.read.parquet(path).select(*fact.columns)


def genome_score_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the genome-score fact (integer-range partitions) and return the stored table."""
    fact = genome_score_fact(spark, root)
    path = _fact_dir(spark, "fact_genome_scores")
    write_genome_fact(fact, path)
    return spark.read.parquet(path).select(*fact.columns)


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_stats(valid_ratings(spark, root))


def rating_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_quartiles_approx(valid_ratings(spark, root))


def rating_quartiles_exact(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_quartiles_exact(valid_ratings(spark, root))


def rating_counts_compact(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_counts_compact(valid_ratings(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_trend(clean_ratings(spark, root))


def genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_pairs(clean_movies(spark, root), valid_ratings(spark, root))


def first_tags(spark: SparkSession, root: str) -> DataFrame:
    return A.first_tags(clean_tags(spark, root))


def user_recent_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.user_recent_activity(clean_ratings(spark, root), CTX)


def tag_sources(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_sources(clean_tags(spark, root), clean_genome_tags(spark, root))


def genre_unnest(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_unnest(clean_movies(spark, root))


def user_rating_bands(spark: SparkSession, root: str) -> DataFrame:
    return A.user_rating_bands(valid_ratings(spark, root))


def widen_genres(spark: SparkSession, root: str) -> DataFrame:
    return A.widen_genres(clean_movies(spark, root))


def genre_volume_ranks(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_volume_ranks(valid_ratings(spark, root), movie_dimension(spark, root))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_change(clean_ratings(spark, root))


def tag_usage_full(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_usage_full(clean_tags(spark, root), clean_genome_scores(spark, root), clean_genome_tags(spark, root))


def genome_top_tags(spark: SparkSession, root: str) -> DataFrame:
    return A.genome_top_tags(clean_genome_scores(spark, root), clean_genome_tags(spark, root))


def tags_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return A.tags_first_seen(clean_tags(spark, root))


def ingest_raw(spark: SparkSession, root: str) -> DataFrame:
    """Load each raw movie file into its own bronze table under the shared folder (overwrite)."""
    use_utc(spark)
    files = {t: table_path(root, t) for t in S.MOVIE_TABLES}
    return S.ingest_files(
        spark, files, new_dir(spark, "raw_movies"), naming=S.bronze_name, mode="overwrite",
        lineage=(CTX.as_of, root),
    )


def clean_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "silver_movies": clean_movies(spark, root),
        "silver_ratings": clean_ratings(spark, root),
        "silver_tags": clean_tags(spark, root),
        "silver_links": clean_links(spark, root),
        "silver_genome_tags": clean_genome_tags(spark, root),
        "silver_genome_scores": clean_genome_scores(spark, root),
    }


def export_clean(spark: SparkSession, root: str) -> DataFrame:
    """Export the six clean tables as single-file Snappy Parquet folders and report row counts."""
    return S.export_parquet(spark, clean_tables(spark, root), new_dir(spark, "exports/movies"), n_files=1)


def promote_raw(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored raw movie tables as external tables and copy them to managed tables."""
    return S.promote_tables(
        spark, {f"bronze_{t}": table_path(root, t) for t in S.MOVIE_TABLES}, location_root=f"{shared_dir(spark)}/catalog"
    )


def _raw_locations(root: str) -> dict[str, str]:
    return {t: table_path(root, t) for t in S.MOVIE_TABLES + S.COMMERCE_TABLES}


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and stored bytes of the twelve raw tables, with a ten-row preview of each."""
    return S.table_profile(spark, _raw_locations(root), show_preview=True)


def raw_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Column types across every stored file of the twelve raw tables."""
    return S.schema_drift(spark, _raw_locations(root))


def tag_dimension(spark: SparkSession, root: str) -> DataFrame:
    return V.dim_tags(clean_tags(spark, root), clean_genome_tags(spark, root), CTX)


def movie_360(spark: SparkSession, root: str) -> DataFrame:
    return V.view_movie_360(movie_dimension(spark, root), rating_fact(spark, root), clean_tags(spark, root), clean_genome_scores(spark, root), clean_genome_tags(spark, root))


def movie_performance(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_movie_performance(movie_360(spark, root))


def user_360(spark: SparkSession, root: str) -> DataFrame:
    return V.view_user_360(user_dimension(spark, root), rating_fact(spark, root), movie_dimension(spark, root), clean_tags(spark, root), CTX)


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_user_engagement(user_360(spark, root))


def genre_analysis(spark: SparkSession, root: str) -> DataFrame:
    return V.view_genre_analysis(rating_fact(spark, root), movie_dimension(spark, root), CTX)


def genre_performance(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_genre_performance(genre_analysis(spark, root))


def genre_combinations(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_genre_combinations(clean_movies(spark, root), valid_ratings(spark, root), CTX)


def tag_intelligence(spark: SparkSession, root: str) -> DataFrame:
    return V.view_tag_intelligence(user_tag_fact(spark, root), clean_genome_scores(spark, root), clean_genome_tags(spark, root), valid_ratings(spark, root), CTX)


def tag_analytics(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_tag_analytics(tag_intelligence(spark, root), CTX)


def time_series(spark: SparkSession, root: str) -> DataFrame:
    return V.kpi_time_series(rating_fact(spark, root), date_dimension(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary. The clean ratings feed five inputs, so they are materialised once."""
    cr = materialize(clean_ratings(spark, root))
    fact = M.fact_ratings(cr, CTX)
    dm = movie_dimension(spark, root)
    return V.kpi_executive_summary(
        fact, V.movie_tiers(fact, dm), M.dim_users(cr, CTX), V.view_genre_analysis(fact, dm, CTX), V.kpi_time_series(fact, M.dim_date(spark, CTX)), CTX
    )


def build_layers(spark: SparkSession, root: str) -> DataFrame:
    """Whole movie job: clean tables, dimensions, facts, profiles and KPIs written under the shared
    folder in dependency order. Each layer is read back from storage by the next, which cuts the
    lineage (a lost executor recomputes from the last written layer, not from raw files).
    Facts are partitioned as laid out: ratings by month, tag events by day, genome scores by an
    integer range of movie ids, movie KPIs by release-year decade. Returns one row per table.
    """
    base = new_dir(spark, "warehouse/movies")
    written: list[tuple[str, str]] = []

    def put(name: str, df: DataFrame, by: list[str] | None = None, sort: list[str] | None = None, writer=None) -> DataFrame:
        path = f"{base}/{name}"
        if writer is not None:
            writer(df, path)
        else:
            S.write_partitioned(df, path, by, sort)
        written.append((name, path))
        return spark.read.parquet(path).select(*df.columns)

    use_utc(spark)
    cl = {k: put(k, v) for k, v in clean_tables(spark, root).items()}
    ratings_v = C.valid_ratings(read_table(spark, root, "ratings"), CTX)
    dm = put("dim_movies", M.dim_movies(cl["silver_movies"], cl["silver_links"], CTX))
    du = put("dim_users", M.dim_users(cl["silver_ratings"], CTX))
    put("dim_genres", M.dim_genres(cl["silver_movies"], CTX))
    dd = put("dim_date", M.dim_date(spark, CTX))
    put("dim_tags", V.dim_tags(cl["silver_tags"], cl["silver_genome_tags"], CTX))
    fr = put("fact_ratings", M.fact_ratings(cl["silver_ratings"], CTX), writer=write_rating_fact)
    ft = put("fact_user_tags", M.fact_user_tags(cl["silver_tags"], CTX), writer=write_tag_fact)
    put("fact_genome_scores", M.fact_genome_scores(cl["silver_genome_scores"], cl["silver_genome_tags"], CTX), writer=write_genome_fact)
    m360 = put("view_movie_360", V.view_movie_360(dm, fr, cl["silver_tags"], cl["silver_genome_scores"], cl["silver_genome_tags"]))
    u360 = put("view_user_360", V.view_user_360(du, fr, dm, cl["silver_tags"], CTX))
    ga = put("view_genre_analysis", V.view_genre_analysis(fr, dm, CTX))
    ti = put("view_tag_intelligence", V.view_tag_intelligence(ft, cl["silver_genome_scores"], cl["silver_genome_tags"], ratings_v, CTX))
    mp = V.kpi_movie_performance(m360).withColumn("release_year_range", (F.floor(F.col("release_year") / 10) * 10).cast("bigint"))
    mp = put("kpi_movie_performance", mp, ["release_year_range"], ["primary_genre"]).drop("release_year_range")
    ue = put("kpi_user_engagement", V.kpi_user_engagement(u360))
    gp = put("kpi_genre_performance", V.kpi_genre_performance(ga))
    put("kpi_genre_combinations", V.kpi_genre_combinations(cl["silver_movies"], ratings_v, CTX))
    put("kpi_tag_analytics", V.kpi_tag_analytics(ti, CTX))
    ts = put("kpi_time_series", V.kpi_time_series(fr, dd))
    put("kpi_executive_summary", V.kpi_executive_summary(fr, mp, ue, ga, ts, CTX))
    rows = [(n, spark.read.parquet(p).count()) for n, p in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Per movie, the ten others whose tags are most alike."""
    return R.similar_by_tags(clean_genome_scores(spark, root))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Learn tastes from clean ratings, save the model and its error, and list ten unseen movies per user."""
    run = new_dir(spark, "models/tastes")
    ratings = R.latest_ratings(valid_ratings(spark, root).withColumnRenamed("rating_value", "rating"))
    with short_lived_shuffles(spark):
        ratings.write.parquet(f"{run}/ratings")
        ratings = spark.read.parquet(f"{run}/ratings")
        taste = R.learn_tastes(ratings)
    taste.model.save(f"{run}/model")
    spark.createDataFrame([(taste.error, taste.mean_error)], "error double, mean_error double").write.parquet(f"{run}/error")
    return R.recommend(taste, ratings, clean_movies(spark, root))
