"""Rankings, shares, changes over time and tag statistics of movies, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans.movies import analytics as A
from quarry.plans.movies import views as V


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings on the last day of January, the first of February and the first of April."""
    a, b, c = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    rows = [(1, 1, 4.0, a), (2, 1, 2.0, a), (1, 2, 5.0, b), (1, 3, 3.0, c), (2, 3, 3.0, c), (3, 3, 3.0, c)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating_value double, rating_date date")


def test_daily_series_counts_rows_not_calendar_days(spark, ratings):
    calendar = spark.createDataFrame([(dt.date(2024, 1, 31), 2024, 1, 1, "Wednesday", False)], "date_day date, year int, month int, quarter int, day_name string, is_weekend boolean")
    a, b, c = V.kpi_time_series(ratings, calendar).collect()
    assert (a.total_ratings, a.avg_rating, a.unique_users, a.unique_movies, a.ma_7day_ratings, a.day_over_day_change, a.month_over_month_pct) == (2, 3.0, 2, 1, 2.0, None, None)
    assert (b.total_ratings, b.ma_7day_ratings, b.ma_7day_avg_rating, b.day_over_day_change, b.day_over_day_pct, b.month_over_month_pct) == (1, 1.5, 4.0, -1, -50.0, -50.0)
    assert (b.day_name, b.is_weekend, b.quarter_ratings, b.quarter_avg_rating, b.activity_level) == ("Thursday", False, 3, 4.0, "Low")
    assert (c.ma_7day_ratings, c.day_over_day_pct, c.week_over_week_pct, c.month_over_month_pct, c.quarter_over_quarter_pct) == (2.0, 200.0, None, 200.0, 0.0)
    assert (c.trend_direction, c.activity_level) == ("Stable", "Very High")


def test_months_compare_with_the_month_before_that_has_ratings(ratings):
    got = A.monthly_change(ratings.withColumnRenamed("rating_value", "rating")).collect()
    assert [(r.month_start.month, r.rating_count, r.prev_count, r.mom_change_pct) for r in got] == [(1, 2, None, None), (2, 1, 2, -50.0), (4, 3, 1, 200.0)]
    assert [(r.avg_rating, r.quarter_count, r.qoq_change_pct) for r in got] == [(3.0, 3, None), (5.0, 3, None), (3.0, 3, 0.0)]


def test_genres_by_volume_and_quality(spark, ratings):
    movies = spark.createDataFrame([(1, "Drama"), (2, "War"), (3, "Drama")], "movie_id long, primary_genre string")
    got = sorted(tuple(r) for r in A.genre_volume_ranks(ratings, movies).collect())
    assert got == [("Drama", 5, 2, 3, 3.0, 83.33, 1, 2), ("War", 1, 1, 1, 5.0, 16.67, 2, 1)]


def test_genre_market_shares_and_positions(spark):
    genres = spark.createDataFrame(
        [("Drama", 600000, 10, 9, 3.8, 1, 1, 300000, 0.65, "Stable"), ("War", 200000, 30, 9, 3.0, 2, 2, 0, 0.1, "Declining")],
        "genre string, total_ratings long, total_movies long, unique_users long, avg_rating double, rank_by_volume int, rank_by_quality int, "
        "ratings_last_5yr long, genre_health_score double, rating_trend string",
    )
    d, w = V.kpi_genre_performance(genres).orderBy("genre").collect()
    assert (d.market_share_pct, d.recent_market_share_pct, d.recent_activity_pct, d.catalog_share_pct) == (75.0, 100.0, 50.0, 25.0)
    assert (w.market_share_pct, w.recent_market_share_pct, w.recent_activity_pct, w.catalog_share_pct) == (25.0, 0.0, 0.0, 75.0)
    assert (d.health_status, w.health_status) == ("Healthy", "Declining")
    assert (d.strategic_position, w.strategic_position) == ("Stars (High Quality, High Volume)", "Dogs (Lower Quality, Low Volume)")


def test_genre_pairs_in_any_order_share_their_kpi(spark):
    movies = spark.createDataFrame([(1, ["Action", "Drama"], 2023), (2, ["Drama", "Action"], 1990), (3, ["War", "Drama"], 2000)], "movie_id long, genres_array array<string>, release_year int")
    rated = spark.createDataFrame([(1, 1, 1, 5.0), (2, 1, 1, 4.0), (1, 2, 1, 3.0), (1, 3, 1, 1.0)], "user_id long, movie_id long, timestamp_unix long, rating_value double")
    (r,) = V.kpi_genre_combinations(movies, rated, min_ratings=2).collect()
    assert (r.genre_combination, r.total_movies, r.total_ratings, r.avg_rating, r.share_of_combo_ratings_pct) == ("Action + Drama", 2, 3, 4.0, 100.0)
    assert (r.recent_movies_5yr, r.pct_positive, r.synergy_score) == (1, 66.7, 0.444)
    assert (r.combo_tier, r.trend, r.audience_reception) == ("Good Quality Combo", "Trending Up", "Favorable")


def test_user_and_genome_tags_meet_by_text(spark):
    tags = spark.createDataFrame([("dark", 1, "2020-01-01"), ("dark", 1, "2019-01-01"), ("old", 2, None)], "tag string, movie_id long, tagged_at string").withColumn("tagged_at", F.to_timestamp("tagged_at"))
    scores = spark.createDataFrame([(1, 7, 0.9), (2, 7, 0.5), (1, 8, 0.5), (1, 9, 0.5)], "movie_id long, tag_id long, relevance double")
    names = spark.createDataFrame([(7, "dark"), (8, "slow"), (9, "calm")], "tag_id long, tag string")
    got = {r.tag: tuple(r)[1:] for r in A.tag_usage_full(tags, scores, names).collect()}
    assert got == {"dark": (2, 1, 2, pytest.approx(0.7)), "old": (1, 1, 0, None), "slow": (0, 0, 1, 0.5), "calm": (0, 0, 1, 0.5)}
    assert {tuple(r) for r in A.tag_sources(tags, names).collect()} == {("dark", "Both"), ("old", "User Generated"), ("slow", "Genome System"), ("calm", "Genome System")}
    top = {r.movie_id: (r.tag_count, [t.tag for t in r.top_tags]) for r in A.genome_top_tags(scores, names, 2).collect()}
    assert top == {1: (3, ["dark", "calm"]), 2: (1, ["dark"])}
    assert [(r.row_no, r.tag, r.first_seen_at and r.first_seen_at.year) for r in A.tags_first_seen(tags).collect()] == [(1, "dark", 2019), (2, "old", None)]
