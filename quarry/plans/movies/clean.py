"""Clean (silver) movie tables.

Each function takes the raw DataFrame(s) and a ``RunContext`` and returns the clean table. Rules
that must run in a fixed order (rank first, validate the winner second) are written that way:
moving a filter before the dedup would change which rows survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ...functions.dates import as_of_epoch, epoch_to_date
from ...functions.text import has_special_chars, trim_ws
from ...operators.audit import RunContext, with_audit
from ...operators.dedup import dedup_best

# The 19 standard genre names of the movie catalogue.
STANDARD_GENRES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western",
)

# Year suffixes at the end of a title, tried in this order: (1983)), (2009– ), (2007-), (1995).
YEAR_PATTERNS = (
    ("double_paren", r"\((\d{4})\)\)"),
    ("endash_range", r"\((\d{4})[–—]\s?\d{0,4}\)"),
    ("hyphen_range", r"\((\d{4})-\d{0,4}\)"),
    ("standard_year", r"\((\d{4})\)"),
)

# Single-word genre names that make a user tag a 'genre' tag.
TAG_GENRE_WORDS = ("action", "comedy", "drama", "thriller", "horror", "sci-fi", "romance")



def silver_movies(movies: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per movie id: longest trimmed title, then longest trimmed genre string.

    The title's year suffix is parsed from its end; ranges are TV series, single years movies.
    Years outside 1800..(as_of year + 5) are flagged and give no release year.
    """
    max_year = int(ctx.as_of[:4]) + 5
    m = movies.filter(F.col("movieId").isNotNull()).select(
        F.col("movieId").alias("movie_id"),
        trim_ws(F.col("title")).alias("_t"),
        trim_ws(F.col("genres")).alias("_g"),
    )
    m = dedup_best(
        m,
        ["movie_id"],
        [F.length("_t").desc_nulls_last(), F.length("_g").desc_nulls_last(), F.col("_t").asc_nulls_last(), F.col("_g").asc_nulls_last()],
    )
    title = F.when(F.col("_t") == "", F.lit(None)).otherwise(F.col("_t"))
    m = m.withColumn("title", title)

    ptype = None
    year = None
    clean = None
    for name, pat in YEAR_PATTERNS:
        hit = F.col("title").rlike(pat + r"\z")
        y = F.regexp_extract(F.col("title"), pat + r"\z", 1)
        c = F.regexp_replace(F.col("title"), r"\s*" + pat + r"\z", "")
        ptype = F.when(hit, F.lit(name)) if ptype is None else ptype.when(hit, F.lit(name))
        year = F.when(hit, y.cast("bigint")) if year is None else year.when(hit, y.cast("bigint"))
        clean = F.when(hit, c) if clean is None else clean.when(hit, c)
    m = m.withColumns(
        {
            "year_pattern_type": ptype.otherwise(F.lit("no_year")),
            "_year": year,
            "_clean": clean.otherwise(F.col("title")),
        }
    )
    valid_year = F.col("_year").between(1800, max_year)
    genres = F.when((F.col("_g") == "") | (F.col("_g") == "(no genres listed)"), F.lit(None)).otherwise(F.col("_g"))
    m = m.withColumn("genres", genres)
    arr = F.when(F.col("genres").isNull(), F.array().cast("array<string>")).otherwise(F.split(F.col("genres"), r"\|"))
    m = m.withColumn("genres_array", arr)
    std = F.array(*[F.lit(g) for g in STANDARD_GENRES])
    out = m.select(
        "movie_id",
        "title",
        F.when(trim_ws(F.col("_clean")) == "", F.lit(None)).otherwise(F.col("_clean")).alias("title_clean"),
        F.when(valid_year, F.col("_year")).alias("release_year"),
        F.when(F.col("year_pattern_type").isin("endash_range", "hyphen_range"), F.lit("TV Series"))
        .when(F.col("year_pattern_type").isin("standard_year", "double_paren"), F.lit("Movie"))
        .otherwise(F.lit("Unknown"))
        .alias("content_type"),
        "genres",
        "genres_array",
        F.size("genres_array").cast("bigint").alias("genre_count"),
        F.col("title").isNull().alias("is_title_missing"),
        F.col("genres").isNull().alias("is_genre_missing"),
        (F.col("year_pattern_type") == "double_paren").alias("has_malformed_year"),
        (F.col("_year").isNotNull() & ~valid_year).alias("has_invalid_year"),
        "year_pattern_type",
        F.exists("genres_array", lambda g: ~F.array_contains(std, g)).alias("has_invalid_genre"),
        F.lit(False).alias("is_duplicate"),
        F.lit(1).cast("bigint").alias("duplicate_rank"),
    )
    return with_audit(out, ctx)


def is_valid_rating(ctx: RunContext = RunContext()) -> Column:
    """Whether the raw columns of a rating event hold a valid one."""
    r = F.col("rating")
    ok = (
        F.col("userId").isNotNull()
        & F.col("movieId").isNotNull()
        & F.col("timestamp").isNotNull()
        & r.isNotNull()
        & (F.col("userId") != 0)
        & (F.col("movieId") != 0)
        & r.between(0.5, 5.0)
        & ((r * 2) == F.floor(r * 2))
        & (F.col("timestamp") > 0)
        & (F.col("timestamp") <= as_of_epoch(ctx.as_of))
    )
    return F.coalesce(ok, F.lit(False))


def valid_ratings(ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """(user_id, movie_id, timestamp_unix, rating) of clean ratings, before calendar parts.

    The highest rating of each (user, movie, time) wins and is then validated, so a group whose
    top row is invalid disappears. Rows are dealt out by key before they are grouped: nearly
    every key is new, so grouping first would hold all keys of a file's part in one task's memory.
    """
    top = ratings.repartition("userId", "movieId", "timestamp").groupBy("userId", "movieId", "timestamp").agg(F.max("rating").alias("rating"))
    return top.filter(is_valid_rating(ctx)).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("timestamp").alias("timestamp_unix"),
        F.col("rating").alias("rating_value"),
    )


def refused_ratings(ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """The raw ratings that do not become rows of ``valid_ratings``, each with the first reason that applies.

    A valid row is a duplicate if its (user, movie, time) holds a higher-rated row, itself valid or not,
    or an equal one that was taken.
    """
    key = ["userId", "movieId", "timestamp"]
    r, t = F.col("rating"), F.col("timestamp")
    reason = (
        F.when(F.col("userId").isNull() | F.col("movieId").isNull() | r.isNull() | t.isNull(), "CRITICAL: Missing Required Field")
        .when((F.col("userId") == 0) | (F.col("movieId") == 0), "CRITICAL: Empty/Zero ID")
        .when(~r.between(0.5, 5.0), "ERROR: Rating Out of Range")
        .when((r * 2) != F.floor(r * 2), "ERROR: Invalid Rating Increment")
        .when((t <= 0) | (t > as_of_epoch(ctx.as_of)), "ERROR: Invalid Timestamp")
        .when(F.row_number().over(Window.partitionBy(*key).orderBy(r.desc_nulls_last())) > 1, "WARNING: Duplicate Record")
    )
    return ratings.withColumn("_reason", reason).filter(F.col("_reason").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", F.col("timestamp").alias("timestamp_unix"),
        F.col("_reason").alias("data_quality_status"), F.col("_source_file").alias("source_file"),
    )


def silver_ratings(ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Valid, deduplicated rating events with UTC calendar parts (see ``valid_ratings``)."""
    v = valid_ratings(ratings, ctx)
    d = epoch_to_date(F.col("timestamp_unix"))
    out = v.select(
        "user_id",
        "movie_id",
        F.col("rating_value").cast("decimal(38,9)").alias("rating"),
        "timestamp_unix",
        F.timestamp_seconds("timestamp_unix").alias("rating_datetime"),
        d.alias("rating_date"),
    ).withColumns(
        {
            "rating_year": F.year("rating_date").cast("bigint"),
            "rating_month": F.month("rating_date").cast("bigint"),
            "rating_day": F.dayofmonth("rating_date").cast("bigint"),
            "rating_day_of_week": F.date_format("rating_date", "EEEE"),
            "data_quality_status": F.lit("VALID"),
            "duplicate_rank": F.lit(1).cast("bigint"),
        }
    )
    return with_audit(out, ctx)


def silver_tags(tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Deduplicated user tags, lower-cased, with type, length and text flags.

    Word count splits the trimmed tag on single spaces, so a double space adds an empty piece.
    A four-digit tag ending in 's' is a decade and a plain four-digit tag a year.
    """
    t = tags.select("userId", "movieId", "tag", "timestamp").dropDuplicates()
    t = t.withColumn("_t", trim_ws(F.col("tag")))
    t = t.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("_t").isNotNull() & (F.length("_t") >= 3))
    low = F.lower(F.col("_t"))
    d = epoch_to_date(F.col("timestamp"))
    out = t.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        low.alias("tag"),
        F.col("_t").alias("tag_original"),
        F.length("_t").cast("bigint").alias("tag_length"),
        F.size(F.split(F.col("_t"), " ")).cast("bigint").alias("tag_word_count"),
        F.when(low.rlike(r"^\d{4}s$"), F.lit("decade"))
        .when(low.rlike(r"^\d{4}$"), F.lit("year"))
        .when(low.isin(*TAG_GENRE_WORDS), F.lit("genre"))
        .otherwise(F.lit("descriptive"))
        .alias("tag_type"),
        F.timestamp_seconds("timestamp").alias("tagged_at"),
        d.alias("tagged_date"),
        F.year(d).cast("bigint").alias("tagged_year"),
        F.month(d).cast("bigint").alias("tagged_month"),
        F.dayofweek(d).cast("bigint").alias("tagged_day_of_week"),
        F.lit(False).alias("is_tag_missing"),
        F.lit(False).alias("is_tag_too_short"),
        (F.length("_t") > 100).alias("is_tag_too_long"),
        has_special_chars(F.col("_t")).alias("has_special_chars"),
        F.lit(False).alias("is_duplicate"),
        F.lit(1).cast("bigint").alias("duplicate_rank"),
    )
    return with_audit(out, ctx)


def silver_links(links: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per movie, preferring a present IMDb id, then a present TMDB id.

    IMDb ids are 'tt' plus the number padded to 7 digits; longer numbers keep every digit.
    """
    l = links.filter(F.col("movieId").isNotNull())
    l = dedup_best(
        l,
        ["movieId"],
        [
            F.col("imdbId").isNull().asc(),
            F.col("tmdbId").isNull().asc(),
            F.col("imdbId").asc_nulls_last(),
            F.col("tmdbId").asc_nulls_last(),
        ],
    )
    raw = F.col("imdbId").cast("string")
    out = l.select(
        F.col("movieId").alias("movie_id"),
        raw.alias("imdb_id_raw"),
        F.when(raw.isNull(), F.lit(None))
        .when(F.length(raw) >= 7, F.concat(F.lit("tt"), raw))
        .otherwise(F.concat(F.lit("tt"), F.lpad(raw, 7, "0")))
        .alias("imdb_id"),
        F.col("tmdbId").cast("bigint").alias("tmdb_id"),
        F.col("imdbId").isNull().alias("is_imdb_missing"),
        F.col("tmdbId").isNull().alias("is_tmdb_missing"),
        F.lit(False).alias("is_duplicate"),
        F.lit(1).cast("bigint").alias("duplicate_rank"),
    )
    return with_audit(out, ctx)


def silver_genome_tags(genome_tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per tag id with its longest trimmed text, lower-cased; too-short winners drop out."""
    g = genome_tags.filter(F.col("tagId").isNotNull()).withColumn("_t", trim_ws(F.col("tag")))
    g = dedup_best(g, ["tagId"], [F.length("_t").desc_nulls_last(), F.col("_t").asc_nulls_last()])
    g = g.filter(F.col("_t").isNotNull() & (F.length("_t") >= 2))
    out = g.select(
        F.col("tagId").alias("tag_id"),
        F.lower("_t").alias("tag"),
        F.col("_t").alias("tag_original"),
        F.length("_t").cast("bigint").alias("tag_length"),
        F.lit(False).alias("is_tag_missing"),
        F.lit(False).alias("is_tag_too_short"),
        (F.length("_t") > 100).alias("is_tag_too_long"),
        has_special_chars(F.col("_t")).alias("has_special_chars"),
        F.lit(False).alias("is_duplicate"),
        F.lit(1).cast("bigint").alias("duplicate_rank"),
    )
    return with_audit(out, ctx)


def relevance_category(r):
    return F.when(r >= 0.8, "high").when(r >= 0.5, "medium").when(r >= 0.2, "low").otherwise("very_low")


def silver_genome_scores(genome_scores: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Highest relevance per (movie, tag), kept only when that winner lies in 0..1.

    The winner is chosen before the range filter, so a pair whose best value is out of range
    disappears even if another of its rows is valid. Unknown tag ids are kept.
    """
    g = genome_scores.groupBy("movieId", "tagId").agg(F.max("relevance").alias("relevance"))
    g = g.filter(F.col("movieId").isNotNull() & F.col("tagId").isNotNull() & F.col("relevance").between(0.0, 1.0))
    out = g.select(
        F.col("movieId").alias("movie_id"),
        F.col("tagId").alias("tag_id"),
        "relevance",
        F.round("relevance", 2).alias("relevance_rounded"),
        relevance_category(F.col("relevance")).alias("relevance_category"),
        F.lit(False).alias("is_relevance_out_of_range"),
        F.lit(False).alias("is_duplicate"),
        F.lit(1).cast("bigint").alias("duplicate_rank"),
    )
    return with_audit(out, ctx)


# Reference SQL (DuckDB dialect): the clean genome scores without audit columns.
SILVER_GENOME_SCORES_SQL = """
WITH top AS (SELECT movieId, tagId, max(relevance) AS relevance FROM genome_scores GROUP BY movieId, tagId)
SELECT movieId AS movie_id, tagId AS tag_id, relevance,
       CASE WHEN relevance >= 0.8 THEN 'high' WHEN relevance >= 0.5 THEN 'medium' WHEN relevance >= 0.2 THEN 'low' ELSE 'very_low' END
       AS relevance_category
FROM top WHERE movieId IS NOT NULL AND tagId IS NOT NULL AND relevance BETWEEN 0 AND 1
"""

# Reference SQL (DuckDB dialect): one row per movie id with its trimmed title and genre list,
# the same preference and tie-break as ``silver_movies``.
MOVIE_GENRE_LISTS_SQL = r"""
WITH t AS (
  SELECT movieId AS movie_id,
         regexp_replace(title, '^\s+|\s+$', '', 'g') AS t, regexp_replace(genres, '^\s+|\s+$', '', 'g') AS g
  FROM movies WHERE movieId IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY length(t) DESC NULLS LAST, length(g) DESC NULLS LAST, t NULLS LAST, g NULLS LAST) AS rn FROM t
)
SELECT movie_id, CASE WHEN g IS NULL OR g = '' OR g = '(no genres listed)' THEN [] ELSE string_split(g, '|') END AS genres_array
FROM r WHERE rn = 1
"""
