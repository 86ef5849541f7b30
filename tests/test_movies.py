import datetime as dt
import math
import random

from pyspark.sql import functions as F

from quarry.operators.audit import RunContext
from quarry.plans.movies import analytics as A
from quarry.plans.movies import clean as C
from quarry.plans.movies import marts as M

LIN = ", _ingestion_timestamp timestamp, _source_file string, _source_bucket string"


def _movies(spark, rows):
    return spark.createDataFrame([r + (None, "f", "b") for r in rows], "movieId bigint, title string, genres string" + LIN)


def test_title_year_patterns_and_genres(spark):
    m = _movies(
        spark,
        [
            (1, "Alpha (1995)", "Action|Comedy"),
            (2, "Beta (1983))", "(no genres listed)"),
            (3, "Gamma (2007-)", "Drama|Space Opera"),
            (4, "Delta (2009– )", "  "),
            (5, "Eps (1700)", "comedy"),
            (6, "Zeta", None),
            (6, "Zeta longer\n", "Drama"),
            (7, "   ", "Drama|Drama"),
            (None, "x (2000)", "Drama"),
        ],
    )
    r = {x.movie_id: x for x in C.silver_movies(m, RunContext()).collect()}
    assert set(r) == {1, 2, 3, 4, 5, 6, 7}
    assert (r[1].year_pattern_type, r[1].release_year, r[1].title_clean, r[1].content_type) == ("standard_year", 1995, "Alpha", "Movie")
    assert (r[2].year_pattern_type, r[2].has_malformed_year, r[2].genres_array, r[2].is_genre_missing) == ("double_paren", True, [], True)
    assert (r[3].year_pattern_type, r[3].content_type, r[3].has_invalid_genre) == ("hyphen_range", "TV Series", True)
    assert (r[4].year_pattern_type, r[4].release_year, r[4].genres) == ("endash_range", 2009, None)
    assert (r[5].release_year, r[5].has_invalid_year, r[5].has_invalid_genre) == (None, True, True)
    assert r[6].title == "Zeta longer" and r[6].genres_array == ["Drama"]
    assert r[7].title is None and r[7].is_title_missing and r[7].genre_count == 2


def test_ratings_top_row_then_validity(spark):
    rows = [
        (1, 10, 4.0, 100), (1, 10, 4.0, 100),  # exact repeat collapses
        (1, 11, 3.0, 100), (1, 11, 5.5, 100),  # invalid winner removes the key
        (2, 10, 3.3, 100), (2, 11, 0.5, 100), (0, 10, 3.0, 100), (3, 10, 3.0, 0),
        (3, 11, 3.0, 1735689600), (3, 12, 3.0, 1735689601), (None, 1, 3.0, 5), (4, 10, None, 100),
    ]
    df = spark.createDataFrame([r + (None, "f", "b") for r in rows], "userId bigint, movieId bigint, rating double, timestamp bigint" + LIN)
    got = sorted((r.user_id, r.movie_id, float(r.rating)) for r in C.silver_ratings(df).collect())
    assert got == [(1, 10, 4.0), (2, 11, 0.5), (3, 11, 3.0)]
    day = C.silver_ratings(df).filter("user_id = 3").first()
    assert day.rating_date == dt.date(2025, 1, 1) and day.rating_day_of_week == "Wednesday"


def test_tags_word_count_and_types(spark):
    rows = [(1, 1, "  Dark  Comedy ", 5), (1, 1, "  Dark  Comedy ", 5), (1, 2, "1990s", 5), (1, 3, "1994", 5), (1, 4, "ab", 5), (1, 5, "Drama!", 5), (None, 1, "xyz", 5), (2, 2, "\tHorror", None)]
    df = spark.createDataFrame([r + (None, "f", "b") for r in rows], "userId bigint, movieId bigint, tag string, timestamp bigint" + LIN)
    r = {(x.movie_id, x.user_id): x for x in C.silver_tags(df).collect()}
    assert len(r) == 5
    assert (r[(1, 1)].tag, r[(1, 1)].tag_word_count, r[(1, 1)].tag_type) == ("dark  comedy", 3, "descriptive")
    assert r[(2, 1)].tag_type == "decade" and r[(3, 1)].tag_type == "year"
    assert r[(5, 1)].has_special_chars and r[(2, 2)].tag_type == "genre" and r[(2, 2)].tagged_at is None


def test_links_prefer_present_ids_and_pad(spark):
    rows = [(1, 123, None), (1, 123, 862.0), (2, None, 5.0), (3, 12345678, 0.0)]
    df = spark.createDataFrame([r + (None, "f", "b") for r in rows], "movieId bigint, imdbId bigint, tmdbId double" + LIN)
    r = {x.movie_id: x for x in C.silver_links(df).collect()}
    assert (r[1].imdb_id, r[1].tmdb_id) == ("tt0000123", 862)
    assert (r[2].imdb_id, r[2].is_imdb_missing) == (None, True)
    assert (r[3].imdb_id, r[3].tmdb_id) == ("tt12345678", 0)


def test_genome_winner_before_range_filter(spark):
    rows = [(1, 1, 1.2), (1, 1, 0.9), (1, 2, 0.8), (1, 2, None), (1, 9999, 0.5), (1, None, 0.5), (2, 1, -0.01)]
    df = spark.createDataFrame([r + (None, "f", "b") for r in rows], "movieId bigint, tagId bigint, relevance double" + LIN)
    got = sorted((r.movie_id, r.tag_id, r.relevance_category) for r in C.silver_genome_scores(df).collect())
    assert got == [(1, 2, "high"), (1, 9999, "medium")]


def test_rating_stats_median_is_observed(spark):
    v = spark.createDataFrame([(u, 1, u, float(r)) for u, r in enumerate([1, 2, 3, 4])] + [(9, 2, 1, 5.0)], "user_id bigint, movie_id bigint, timestamp_unix bigint, rating_value double")
    r = {x.movie_id: x for x in A.rating_stats(v).collect()}
    assert r[1].median_rating == 2.0 and r[1].mean_rating == 2.5 and r[1].positive_pct == 25.0
    assert r[2].stddev_rating is None and r[2].median_rating == 5.0


def test_genre_pairs_count_repeats(spark):
    m = _movies(spark, [(1, "A (2000)", "Drama|Action|Drama"), (2, "B (2001)", "Action|Drama")])
    mv = C.silver_movies(m)
    v = spark.createDataFrame([(1, 1, 1, 4.0), (2, 1, 1, 2.0), (1, 2, 1, 5.0)], "user_id bigint, movie_id bigint, timestamp_unix bigint, rating_value double")
    r = {(x.genre_a, x.genre_b): x for x in A.genre_pairs(mv, v).collect()}
    assert r[("Action", "Drama")].movie_count == 2 and r[("Action", "Drama")].rating_count == 2 * 2 + 1
    assert r[("Drama", "Drama")].rating_count == 2 and abs(r[("Action", "Drama")].avg_rating - (2 * 6 + 5) / 5) < 1e-9


def test_dim_date_labels(spark):
    d = {r.date_day: r for r in M.dim_date(spark, RunContext()).collect()}
    assert d[dt.date(2025, 1, 1)].period_label == "Today"
    assert d[dt.date(2024, 12, 31)].period_label == "Yesterday"
    assert d[dt.date(2025, 2, 1)].period_label == "Future"
    assert d[dt.date(1995, 1, 1)].week_of_year == 1 and d[dt.date(1995, 1, 1)].day_name == "Sunday"
    assert max(d) == dt.date(2030, 1, 1)


def test_first_tags_and_top_tags_bounded(spark):
    t = spark.createDataFrame([(1, f"t{i:02d}") for i in range(15)] + [(1, "t00")], "movie_id bigint, tag string")
    r = A.first_tags(t).first()
    assert r.tag_events == 16 and r.distinct_tags == 15 and r.first_tags == [f"t{i:02d}" for i in range(10)]


def test_global_row_number_matches_window(spark):
    from pyspark.sql import Window

    from quarry.operators.windows import global_row_number

    df = spark.createDataFrame([(i, (i * 37) % 11, f"t{i}") for i in range(500)], "id bigint, score bigint, tag string")
    order = [F.col("score").desc(), F.col("tag").asc()]
    a = {r.id: r.rk for r in global_row_number(df, order, "rk", partitions=7).collect()}
    b = {r.id: r.rk for r in df.withColumn("rk", F.row_number().over(Window.orderBy(*order))).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def _ranked_quartiles(rows):
    by = {}
    for _, m, _, v in rows:
        by.setdefault(m, []).append(v)
    out = {}
    for m, vs in by.items():
        vs.sort()
        n = len(vs)
        out[m] = (n, vs, [vs[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75)])
    return out


def test_quartiles_exact_and_approx_against_ranks(spark):
    rng = random.Random(7)
    steps = [0.5 * k for k in range(1, 11)]
    rows = [(u, 1, u, rng.choice(steps)) for u in range(1, 3001)]  # one hot movie
    rows += [(1, 2, 1, 4.0)]  # a single rating
    rows += [(u, 3, u, 3.0) for u in range(1, 5)] + [(9, 3, 9, 5.0)]  # heavy ties
    rows += [(u, 4, u, rng.choice(steps)) for u in range(1, 8)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, timestamp_unix bigint, rating_value double")
    want = _ranked_quartiles(rows)
    exact = {r.movie_id: r for r in A.rating_quartiles_exact(df).collect()}
    approx = {r.movie_id: r for r in A.rating_quartiles_approx(df).collect()}
    assert set(exact) == set(approx) == set(want)
    for m, (n, vs, qs) in want.items():
        e, a = exact[m], approx[m]
        assert e.rating_count == a.rating_count == n
        assert [e.q25, e.median, e.q75] == qs
        for p, got in zip((0.25, 0.5, 0.75), (a.q25, a.median, a.q75)):
            rank = math.ceil(p * n)
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            assert lo - 0.01 * n <= rank <= hi + 0.01 * n


def test_ratings_are_either_clean_or_refused_with_a_reason(spark):
    rows = [
        (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 3.0, 10),  # one is kept
        (2, 1, 9.0, 10), (2, 1, 3.0, 10),  # the highest is out of range, the other still a duplicate
        (None, 1, 3.0, 10), (0, 1, 3.0, 10), (3, 1, 3.3, 10), (3, 1, 3.0, 0), (3, 1, None, 10),
    ]
    df = spark.createDataFrame([r + (None, "f", "b") for r in rows], "userId bigint, movieId bigint, rating double, timestamp bigint" + LIN)
    got = sorted((r.data_quality_status.split(": ")[1], r.rating) for r in C.refused_ratings(df).filter("rating is not null").collect())
    assert got == [("Duplicate Record", 3.0), ("Duplicate Record", 3.0), ("Duplicate Record", 4.0), ("Empty/Zero ID", 3.0), ("Invalid Rating Increment", 3.3), ("Invalid Timestamp", 3.0), ("Missing Required Field", 3.0), ("Rating Out of Range", 9.0)]
    assert C.refused_ratings(df).count() + C.silver_ratings(df).count() == len(rows)


def test_genre_statistics_count_users_and_movies_once(spark):
    from quarry.plans.movies.views import view_genre_analysis

    rows = [(1, 1, 4.0, "2024-01-01"), (1, 2, 5.0, "2016-01-01"), (2, 1, 1.0, "1999-01-01"), (3, 3, 3.0, "2024-01-01")]
    fact = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating_value double, rating_date string").withColumn("rating_date", F.to_date("rating_date"))
    movies = spark.createDataFrame([(1, "Drama", 2016), (2, "Drama", None), (3, "War", 2020), (4, "War", 2021)], "movie_id bigint, primary_genre string, release_year int")
    r = {x.genre: x for x in view_genre_analysis(fact, movies).collect()}
    d = r["Drama"]
    assert (d.total_ratings, d.total_movies, d.unique_users, d.avg_rating, d.rating_stddev, d.rating_median) == (3, 2, 2, 3.33, 2.08, 4.0)
    assert (d.ratings_last_5yr, d.ratings_last_10yr, d.avg_rating_last_5yr, d.rank_by_volume) == (1, 2, 4.0, 1)
    assert (r["War"].total_movies, r["War"].rating_stddev, r["War"].rank_by_users) == (1, None, 2)
    assert (d.positive_ratings, d.negative_ratings, d.pct_positive, d.avg_ratings_per_movie, d.movies_last_10yr, d.movies_last_5yr) == (2, 1, 66.7, 1.5, 1, 0)
    assert (d.genre_mood, d.genre_super_category, r["War"].typical_setting, r["War"].movies_last_5yr) == ("Thoughtful", "Dramatic & Mysterious", "Historical", 1)


def test_tag_view_describes_user_and_genome_tags(spark):
    from quarry.plans.movies.views import kpi_tag_analytics, view_tag_intelligence

    events = [(1, 1, "dark", "descriptive", "2024-12-01"), (1, 1, "dark", "descriptive", "2024-03-01"), (2, 2, "dark", "descriptive", "2010-05-05"), (2, 2, "1990s", "decade", None)]
    fact = spark.createDataFrame(events, "user_id bigint, movie_id bigint, tag string, tag_type string, tagged_at string").withColumn("tagged_at", F.to_timestamp("tagged_at"))
    genome = spark.createDataFrame([(1, 7, 0.9), (2, 7, 0.5), (1, 8, 0.1)], "movie_id bigint, tag_id bigint, relevance double")
    names = spark.createDataFrame([(7, "dark"), (8, "plot twist"), (9, "unused")], "tag_id bigint, tag string")
    ratings = spark.createDataFrame([(1, 5.0), (1, 4.0), (2, 1.0)], "movie_id bigint, rating_value double")
    view = view_tag_intelligence(fact, genome, names, ratings)
    r = {x.tag: x for x in view.collect()}
    assert set(r) == {"dark", "1990s", "plot twist"}
    dark, decade, twist = r["dark"], r["1990s"], r["plot twist"]
    assert (dark.user_tag_uses, dark.unique_users, dark.movies_tagged, dark.uses_last_90d, dark.uses_last_year) == (3, 2, 2, 1, 2)
    assert (dark.first_used, dark.last_used) == (dt.date(2010, 5, 5), dt.date(2024, 12, 1))
    # movie 1 was tagged twice: (2 * 9 + 1) / (2 * 2 + 1)
    assert (dark.avg_rating_of_tagged_movies, dark.ratings_for_tagged_movies, dark.rank_by_quality) == (3.8, 3, 1)
    assert (dark.genome_avg_relevance, dark.genome_relevance_stddev, dark.high_relevance_count, dark.total_movie_coverage) == (0.7, 0.283, 1, 4)
    assert [x.tag_source for x in (dark, decade, twist)] == ["Both", "User Generated", "Genome System"]
    assert [x.tag_category for x in (dark, decade, twist)] == ["Mood/Tone", "Decade/Year", "Story Element"]
    assert [x.tag_type for x in (dark, decade, twist)] == ["descriptive", "decade", "descriptive"]
    assert [x.rank_by_quality for x in (dark, decade, twist)] == [1, 2, 3] and (twist.word_count, twist.tag_length) == (2, 10)
    assert [x.activity_level for x in (dark, decade, twist)] == ["Recently Active", "Genome Only", "Genome Only"]
    k = {x.tag: x for x in kpi_tag_analytics(view).collect()}
    assert (k["dark"].uses_per_user, k["dark"].pct_uses_last_90d, k["dark"].tag_segment, k["dark"].lifecycle_stage) == (1.5, 33.33, "Niche but Relevant", "Emerging")
    assert (k["plot twist"].uses_per_user, k["plot twist"].lifecycle_stage, k["plot twist"].days_since_last_use) == (None, "Genome Only", None)


def test_ratings_are_dealt_out_before_they_are_grouped(spark):
    from quarry.plans.movies.clean import valid_ratings

    rows = spark.createDataFrame([(1, 2, 30, 4.0), (1, 2, 30, 3.0), (None, 2, 30, 4.0), (1, 2, 31, 9.0), (1, 2, 31, 4.0)], "userId bigint, movieId bigint, timestamp bigint, rating double")
    found = valid_ratings(rows)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("hashpartitioning") or plan.rindex("HashAggregate") < plan.rindex("REPARTITION")
    assert [tuple(r) for r in found.collect()] == [(1, 2, 30, 4.0)]
