"""Movie star schema: dimensions and facts built from the clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.bands import band
from ...functions.dates import date_key, sunday_week
from ...functions.keys import fingerprint64
from ...operators.audit import RunContext, with_validity

# Genre attribute lists, tested in the order written; names match exactly.
GENRE_SUPER_CATEGORY = (
    (("Action", "Adventure", "Thriller", "War", "Crime"), "Action & Adventure"),
    (("Comedy", "Romance", "Musical"), "light Entertainment"),
    (("Drama", "Film-Noir", "Mystery"), "Dramatic & Mysterious"),
    (("Horror", "Sci-Fi", "Fantasy"), "Speculative Fiction"),
    (("Animation", "Children"), "Family & Animation"),
    (("Documentary", "Western"), "Documentary & Western"),
)
GENRE_MOOD = (
    (("Action", "Thriller", "Horror", "War", "Crime"), "High Intensity"),
    (("Drama", "Mystery", "Film-Noir", "Documentary"), "Thoughtful"),
    (("Comedy", "Romance", "Musical", "Animation"), "Feel Good"),
    (("Sci-Fi", "Fantasy", "Adventure"), "Escapist"),
)
TARGET_AUDIENCE = (
    (("Children", "Animation", "Musical"), "Family"),
    (("Action", "Sci-Fi", "Fantasy", "Adventure"), "Youth & Young Adult"),
    (("Drama", "Film-Noir", "Documentary", "Mystery"), "Mature"),
    (("Horror", "Thriller"), "Thrill Seekers"),
)
CONTENT_RATING = (
    (("Children", "Animation"), "G / PG"),
    (("Comedy", "Romance", "Musical", "Adventure"), "PG / PG-13"),
    (("Action", "Thriller", "Sci-Fi", "Fantasy"), "PG-13 / R"),
    (("Horror", "Crime", "Film-Noir"), "R"),
)
TYPICAL_SETTING = (
    (("Sci-Fi", "Fantasy"), "Speculative"),
    (("Western", "War"), "Historical"),
    (("Documentary",), "Real World"),
)


def genre_attributes(genre: Column) -> dict[str, Column]:
    """Key and descriptive attributes of a genre name; a NULL name has none."""
    lists = {
        "genre_super_category": (GENRE_SUPER_CATEGORY, "Other"),
        "genre_mood": (GENRE_MOOD, "Mixed"),
        "target_audience": (TARGET_AUDIENCE, "General"),
        "typical_content_rating": (CONTENT_RATING, "Varies"),
        "typical_setting": (TYPICAL_SETTING, "Contemporary"),
    }
    named = {name: F.when(genre.isNotNull(), band(genre, rules, default)) for name, (rules, default) in lists.items()}
    return {"genre_key": fingerprint64(genre)} | named


def dim_genres(clean_movies: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per distinct genre name listed by clean movies, with descriptive attributes."""
    g = clean_movies.select(F.explode("genres_array").alias("genre_name")).filter(F.col("genre_name").isNotNull()).distinct()
    about = genre_attributes(F.col("genre_name"))
    return g.select(
        about.pop("genre_key").alias("genre_key"),
        "genre_name",
        *(c.alias(name) for name, c in about.items()),
        ctx.as_of_ts.alias("created_at"),
        ctx.as_of_ts.alias("updated_at"),
    )


def dim_movies(clean_movies: DataFrame, clean_links: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean movies with their links, decade, era, age band, primary genre and completeness.

    A NULL year takes the oldest label of each band; a movie without a links row can be Complete.
    """
    as_of_year = int(ctx.as_of[:4])
    links = clean_links.select("movie_id", "imdb_id", "tmdb_id", "is_imdb_missing", "is_tmdb_missing")
    m = clean_movies.join(links, "movie_id", "left")
    y = F.col("release_year")
    age = F.lit(as_of_year) - y
    decade_labels = [(yr, f"{yr}s") for yr in (2020, 2010, 2000, 1990, 1980, 1970, 1960)]
    out = m.select(
        "movie_id",
        "title",
        "title_clean",
        "release_year",
        (F.floor(y / 10) * 10).cast("bigint").alias("release_decade"),
        band(y, decade_labels, "Before 1960s").alias("release_decade_label"),
        band(y, [(2020, "Modern Era"), (2000, "Digital Era"), (1980, "Contemporary Era"), (1960, "Golden Age")], "Classic Era").alias("movie_era"),
        age.cast("bigint").alias("movie_age_years"),
        band(age, [(2, "Brand New"), (5, "Recent"), (10, "Modern"), (20, "Contemporary"), (40, "Classic")], "Vintage", op="<=").alias("movie_age_category"),
        "genres",
        "genres_array",
        "genre_count",
        F.coalesce(F.get(F.col("genres_array"), 0), F.lit("Unknown")).alias("primary_genre"),
        F.when(F.col("genre_count") == 1, "Single Genre")
        .when(F.col("genre_count") == 2, "Dual Genre")
        .when(F.col("genre_count") == 3, "Triple Genre")
        .when(F.col("genre_count") >= 4, "Multi Genre")
        .otherwise("No Genre")
        .alias("genre_category"),
        "imdb_id",
        "tmdb_id",
        "is_genre_missing",
        "has_invalid_year",
        "has_invalid_genre",
        "is_imdb_missing",
        "is_tmdb_missing",
        F.when(
            F.col("is_genre_missing") | F.col("has_invalid_year") | F.coalesce(F.col("is_imdb_missing"), F.lit(False)),
            "Incomplete",
        )
        .otherwise("Complete")
        .alias("data_completeness"),
    )
    return with_validity(out, ctx).withColumn("created_at", ctx.as_of_ts)


def dim_users(clean_ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per rating user: first and last activity, counts, tenure and bands."""
    u = clean_ratings.groupBy("user_id").agg(
        F.min("rating_date").alias("first_rating_date"),
        F.max("rating_date").alias("last_rating_date"),
        F.count(F.lit(1)).alias("lifetime_rating_count"),
        F.count_distinct("movie_id").alias("lifetime_movies_count"),
    )
    tenure = F.datediff("last_rating_date", "first_rating_date")
    since = F.datediff(ctx.as_of_date, F.col("last_rating_date"))
    u = u.withColumns(
        {
            "first_rating_year": F.year("first_rating_date").cast("bigint"),
            "last_rating_year": F.year("last_rating_date").cast("bigint"),
            "user_tenure_days": tenure.cast("bigint"),
            "day_since_last_activity": since.cast("bigint"),
        }
    )
    n = F.col("lifetime_rating_count")
    t = F.col("user_tenure_days")
    out = u.select(
        "user_id",
        "first_rating_date",
        "last_rating_date",
        "first_rating_year",
        "last_rating_year",
        "user_tenure_days",
        "day_since_last_activity",
        "lifetime_rating_count",
        "lifetime_movies_count",
        F.when(t > 0, F.round(n / t, 2)).alias("avg_ratings_per_day"),
        band(n, [(2000, "Super Power User"), (1000, "Power User"), (500, "Heavy User"), (100, "Regular User"), (20, "Casual User")], "Light User").alias("user_type"),
        band(t, [(3650, "10+ Years"), (1825, "5-10 Years"), (730, "2-5 Years"), (100, "1-2 Years")], "Less than 1 Year").alias("tenure_category"),
        band(F.col("day_since_last_activity"), [(30, "Active (30d)"), (90, "Recent (90d)"), (365, "Occasional (1yr)"), (730, "Dormant (2yr)")], "Inactive (2+yr)", op="<=").alias("activity_status"),
        F.concat(F.lit("Cohort "), F.col("first_rating_year").cast("string")).alias("user_cohort"),
        band(F.col("first_rating_year"), [(2020, "2020s Cohort"), (2015, "2015-2019 Cohort"), (2010, "2010-2014 Cohort"), (2005, "2005-2009 Cohort")], "Pre-2005 Cohort").alias("user_cohort_group"),
    )
    return with_validity(out, ctx).withColumn("created_at", ctx.as_of_ts)


def star_category(r):
    return F.when(r >= 4.5, 5).when(r >= 3.5, 4).when(r >= 2.5, 3).when(r >= 1.5, 2).otherwise(1).cast("bigint")


def rating_sentiment(r):
    return F.when(r >= 4.0, "Positive").when(r >= 3.0, "Neutral").otherwise("Negative")


def fact_ratings(clean_ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per clean rating with a 64-bit key, yyyyMMdd date key, stars and sentiment."""
    r = F.col("rating")
    return clean_ratings.select(
        fingerprint64(F.col("user_id"), F.col("movie_id"), F.col("timestamp_unix")).alias("rating_key"),
        "user_id",
        "movie_id",
        date_key(F.col("rating_date")).alias("date_key"),
        "rating_year",
        "rating_month",
        "rating_day",
        "rating_day_of_week",
        r.alias("rating_value"),
        star_category(r).alias("rating_star_category"),
        rating_sentiment(r).alias("rating_sentiment"),
        "rating_date",
        "rating_datetime",
        "timestamp_unix",
        F.col("loaded_at").alias("source_loaded_at"),
        ctx.as_of_ts.alias("created_at"),
        F.lit("silver_ratings").alias("source_table"),
    )


def fact_user_tags(clean_tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per clean tag event with event, tag and date keys and word-count complexity."""
    wc = F.col("tag_word_count")
    return clean_tags.select(
        fingerprint64(F.col("user_id"), F.col("movie_id"), F.col("tag"), F.unix_seconds("tagged_at")).alias("tag_event_key"),
        "user_id",
        "movie_id",
        fingerprint64(F.col("tag")).alias("tag_key"),
        date_key(F.col("tagged_date")).alias("date_key"),
        "tag",
        "tag_type",
        "tag_original",
        "tag_length",
        "tag_word_count",
        "tagged_year",
        "tagged_month",
        "tagged_at",
        "tagged_date",
        F.when(wc == 1, "Single Word").when(wc == 2, "Two Words").otherwise("Multi Word").alias("tag_complexity"),
        F.col("loaded_at").alias("source_loaded_at"),
        ctx.as_of_ts.alias("created_at"),
        F.lit("silver_tags").alias("source_table"),
    )


RELEVANCE_DETAIL = (
    (0.9, "Extremely Relevant"),
    (0.8, "Highly Relevant"),
    (0.7, "Very Relevant"),
    (0.5, "Moderately Relevant"),
    (0.3, "Somewhat Relevant"),
    (0.2, "Slightly Relevant"),
)


def fact_genome_scores(clean_scores: DataFrame, clean_genome_tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean scores with their tag text (left join: unknown ids keep a NULL tag) and relevance labels.

    The genome vocabulary is a fixed list of a few hundred tags, so it is broadcast.
    """
    tags = clean_genome_tags.select("tag_id", "tag", "tag_original")
    s = clean_scores.join(tags, "tag_id", "left")
    r = F.col("relevance")
    return s.select(
        fingerprint64(F.col("movie_id"), F.col("tag_id")).alias("genome_score_key"),
        "movie_id",
        "tag_id",
        fingerprint64(F.col("tag")).alias("tag_key"),
        "tag",
        "tag_original",
        r.alias("relevance_score"),
        "relevance_rounded",
        "relevance_category",
        band(r, RELEVANCE_DETAIL, "Marginally Relevant").alias("relevance_detail_category"),
        (F.floor(r * 10) / 10).alias("relevance_band"),
        F.when(r >= 0.8, 1).otherwise(0).cast("bigint").alias("is_highly_relevant"),
        F.when(r >= 0.5, 1).otherwise(0).cast("bigint").alias("is_medium_relevant"),
        F.when(r < 0.2, 1).otherwise(0).cast("bigint").alias("is_lowly_relevant"),
        F.col("loaded_at").alias("source_loaded_at"),
        ctx.as_of_ts.alias("created_at"),
        F.lit("silver_genome_scores").alias("source_table"),
    )


SEASONS = ((12, 1, 2), "Winter"), ((3, 4, 5), "Spring"), ((6, 7, 8), "Summer")


def dim_date(spark, ctx: RunContext = RunContext(), start: str = "1995-01-01", years_ahead: int = 5) -> DataFrame:
    """Calendar from ``start`` to as_of + 5 years inclusive: parts, names, bounds, offsets, flags.

    Weeks are numbered from Sunday (0..53); week and month offsets count boundaries crossed;
    dates after the current week are labelled Future.
    """
    today = ctx.as_of_date
    end = F.add_months(today, 12 * years_ahead)
    d0 = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), end)).alias("date_day"))
    d = F.col("date_day")
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    today_week = F.date_sub(today, F.dayofweek(today) - 1)
    months_from = (F.year(d) * 12 + F.month(d)) - (F.year(today) * 12 + F.month(today))
    weeks_from = F.floor(F.datediff(week_start, today_week) / 7)
    q_start = F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))
    out = d0.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.quarter(d).cast("bigint").alias("quarter"),
        sunday_week(d).alias("week_of_year"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofweek(d).cast("bigint").alias("day_of_week_num"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "EEE").alias("day_name_short"),
        week_start.alias("week_start_date"),
        F.trunc(d, "month").alias("month_start_date"),
        q_start.alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("quarter_end_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
        F.datediff(d, today).cast("bigint").alias("days_from_today"),
        weeks_from.cast("bigint").alias("weeks_from_today"),
        months_from.cast("bigint").alias("months_from_today"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == q_start).alias("is_quarter_start"),
        (d == F.date_sub(F.add_months(q_start, 3), 1)).alias("is_quarter_end"),
        (F.dayofyear(d) == 1).alias("is_year_start"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        (d == today).alias("is_today"),
        (d == F.date_sub(today, 1)).alias("is_yesterday"),
        F.when(d == today, "Today")
        .when(d == F.date_sub(today, 1), "Yesterday")
        .when(d > F.date_add(today_week, 6), "Future")
        .when(week_start == today_week, "This Week")
        .when(week_start == F.date_sub(today_week, 7), "Last Week")
        .when(months_from == 0, "This Month")
        .when(months_from == -1, "Last Month")
        .when((F.year(d) == F.year(today)) & (F.quarter(d) == F.quarter(today)), "This Quarter")
        .when(F.year(d) == F.year(today), "This Year")
        .otherwise("Historical")
        .alias("period_label"),
        band(F.month(d), SEASONS, "Fall").alias("season"),
        F.quarter(d).cast("bigint").alias("fiscal_quarter"),
        F.year(d).cast("bigint").alias("fiscal_year"),
        ctx.as_of_ts.alias("created_at"),
    )
    return out
