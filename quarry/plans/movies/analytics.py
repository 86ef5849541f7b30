"""Movie analytics over the clean tables: per-movie, per-user, per-day and per-genre results.

Rating tables are large and skewed (one movie holds about a tenth of all ratings), so every
per-movie statistic is a partial aggregate: Spark reduces each task's rows per key before the
shuffle. Medians use ``percentile_disc``, whose per-task state is a value→count map; ratings take
at most ten distinct values, so that state stays tiny however hot the movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ...functions.arrays import element_pairs
from ...functions.numbers import compact_number, pct
from ...operators.audit import RunContext
from ...operators.dedup import top_k_per_key
from ...operators.windows import lag_of, moving_avg, pct_change
from .clean import STANDARD_GENRES


def summarise_ratings(counts: DataFrame, key: str, *more: Column) -> DataFrame:
    """Per ``key``: ``total``, ``mean``, ``stddev`` (sample), ``median`` (observed) and the aggregates ``more``.

    ``counts`` has a row per key and rating value (and what else splits them) with the count ``n``.
    Ratings take at most ten values, so these rows are few however many ratings a key has.
    """
    r, n = F.col("rating_value").cast("double"), F.col("n")
    total, first, second = F.sum(n), F.sum(n * r), F.sum(n * r * r)
    g = counts.groupBy(key).agg(
        total.alias("total"),
        (first / total).alias("mean"),
        F.sqrt(F.greatest(F.try_divide(second - first * first / total, (total - 1).cast("double")), F.lit(0.0))).alias("stddev"),
        F.array_sort(F.collect_list(F.struct(r.alias("v"), n.alias("n")))).alias("_values"),
        *more,
    )
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("v"))

    def step(acc: Column, x: Column) -> Column:
        reached = acc["v"].isNull() & ((acc["seen"] + x["n"]) * 2 >= F.col("total"))
        return F.struct((acc["seen"] + x["n"]).alias("seen"), F.when(reached, x["v"]).otherwise(acc["v"]).alias("v"))

    g = g.withColumn("median", F.aggregate("_values", start, step, lambda acc: acc["v"])).drop("_values")
    return g.withColumn("stddev", F.when(F.col("total") > 1, F.col("stddev")))


def distinct_per_key(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per ``key``, reduced to pairs before they are counted."""
    return df.select(key, col).distinct().groupBy(key).agg(F.count(col).alias(name))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: count, distinct users, mean, sample deviation, observed median, extremes, positive share.

    ``ratings`` has the columns of ``valid_ratings`` (user_id, movie_id, timestamp_unix, rating_value).
    """
    r = F.col("rating_value")
    counts = ratings.groupBy("movie_id", "rating_value").agg(F.count(F.lit(1)).alias("n"))
    positive = F.coalesce(F.sum(F.when(r >= 4.0, F.col("n"))), F.lit(0))
    s = summarise_ratings(counts, "movie_id", F.min(r).alias("min_rating"), F.max(r).alias("max_rating"), positive.alias("_positive"))
    return s.join(distinct_per_key(ratings, "movie_id", "user_id", "user_count"), "movie_id").select(
        "movie_id",
        F.col("total").alias("rating_count"),
        "user_count",
        F.round("mean", 2).alias("mean_rating"),
        F.round("stddev", 2).alias("stddev_rating"),
        F.col("median").alias("median_rating"),
        "min_rating",
        "max_rating",
        pct(F.col("_positive"), F.col("total")).alias("positive_pct"),
    )


def rating_quartiles_approx(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per movie: exact count and approximate q25, median, q75 of its ratings.

    A bounded sketch per movie (``percentile_approx``); each result is an observed rating whose
    rank is within count/accuracy of the exact rank ceil(p·count) — 0.1 % at the default.
    """
    q = F.percentile_approx("rating_value", [0.25, 0.5, 0.75], accuracy)
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), q.alias("_q")).select(
        "movie_id",
        "rating_count",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q75"),
    )


def rating_quartiles_exact(ratings: DataFrame) -> DataFrame:
    """Per movie: count and exact q25, median, q75 — the ratings at ranks ceil(p·count).

    ``percentile_disc`` keeps a value→count map per task and merges maps after the shuffle;
    ratings take at most ten distinct values, so even the hottest movie costs ten entries per
    task, and the result pins the rank error of ``rating_quartiles_approx``.
    """
    def disc(p: float):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY rating_value)").cast("double")

    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        disc(0.25).alias("q25"),
        disc(0.5).alias("median"),
        disc(0.75).alias("q75"),
    )


def rating_counts_compact(ratings: DataFrame) -> DataFrame:
    """Per movie: rating count and its compact display form (1.2K, 3.4M)."""
    c = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return c.withColumn("rating_count_display", compact_number(F.col("rating_count")))


def daily_activity(clean_ratings: DataFrame) -> DataFrame:
    """One row per UTC date with clean ratings: count and mean rating."""
    return clean_ratings.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )


def daily_trend(clean_ratings: DataFrame) -> DataFrame:
    """Daily counts with 7- and 30-row moving averages and day/week changes.

    Windows count rows (days with ratings), not calendar days. The day series is small, so the
    ordered window runs in one partition after the aggregation.
    """
    d = daily_activity(clean_ratings)
    o = [F.col("rating_date")]
    prev1 = lag_of("rating_count", o, 1)
    prev7 = lag_of("rating_count", o, 7)
    return d.select(
        "rating_date",
        "rating_count",
        "avg_rating",
        moving_avg("rating_count", o, 7).alias("ma7_count"),
        moving_avg("rating_count", o, 30).alias("ma30_count"),
        (F.col("rating_count") - prev1).alias("dod_change"),
        (F.col("rating_count") - prev7).alias("wow_change"),
        pct_change(F.col("rating_count"), prev1).alias("dod_pct"),
    ).orderBy("rating_date")


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: count and sum of valid ratings (the reduction joined to wider per-movie data)."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating_value").alias("sum_ratings")
    )


def movie_genre_pairs(clean_movies: DataFrame, *extra: str) -> DataFrame:
    """One row per movie and pair of genre-list positions i < j, names ordered (genre_a <= genre_b)."""
    e = clean_movies.select("movie_id", *extra, F.explode(element_pairs(F.col("genres_array"))).alias("_p"))
    return e.select("movie_id", *extra, F.col("_p.a").alias("genre_a"), F.col("_p.b").alias("genre_b"))


def genre_pairs(clean_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Genre pairs per pair of list positions i < j, names ordered; movies and ratings each covers.

    Pairs are generated inside each movie row (no self-join). Ratings are first reduced to a count
    and sum per movie, so the join multiplies per-movie rows by the (small) number of pairs in that
    movie's list, never rating rows.
    """
    p = movie_genre_pairs(clean_movies)
    p = p.groupBy("movie_id", "genre_a", "genre_b").agg(F.count(F.lit(1)).alias("occ"))
    p = p.join(movie_rating_totals(ratings), "movie_id", "left")
    n = F.coalesce(F.col("n_ratings"), F.lit(0)) * F.col("occ")
    s = F.col("sum_ratings") * F.col("occ")
    g = p.groupBy("genre_a", "genre_b").agg(
        F.count_distinct("movie_id").alias("movie_count"), F.sum(n).alias("rating_count"), F.sum(s).alias("_s")
    )
    return g.select(
        "genre_a", "genre_b", "movie_count", F.col("rating_count").cast("bigint").alias("rating_count"),
        F.try_divide(F.col("_s"), F.col("rating_count")).alias("avg_rating"),
    )


def first_tags(clean_tags: DataFrame, k: int = 10) -> DataFrame:
    """Per movie: tag events, distinct tags and the first ``k`` distinct tags by code point.

    One pass reduces tag events to counts per (movie, tag); event and distinct counts come from
    those pairs, and the pairs are ranked with a partial top-k, so no movie's full tag set is
    gathered into one array.
    """
    pairs = clean_tags.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("_n"))
    counts = pairs.groupBy("movie_id").agg(
        F.sum("_n").cast("bigint").alias("tag_events"), F.count(F.lit(1)).alias("distinct_tags")
    )
    top = top_k_per_key(pairs, ["movie_id"], [F.col("tag").asc()], k, "_r")
    ft = top.groupBy("movie_id").agg(F.array_sort(F.collect_list("tag")).alias("first_tags"))
    return counts.join(ft, "movie_id").select("movie_id", "tag_events", "distinct_tags", "first_tags")


def user_recent_activity(clean_ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per user: clean ratings in the trailing 30, 90 and 365 days before as_of, with totals."""
    d = F.col("rating_date")

    def since(n: int):
        return d >= F.date_sub(ctx.as_of_date, n)

    u = clean_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.count_if(since(30)).alias("ratings_30d"),
        F.count_if(since(90)).alias("ratings_90d"),
        F.count_if(since(365)).alias("ratings_365d"),
        F.count_distinct(F.when(since(365), F.col("movie_id"))).alias("distinct_movies_365d"),
        F.max(d).alias("last_rating_date"),
    )
    return u.withColumn("days_since_last", F.datediff(ctx.as_of_date, F.col("last_rating_date")))


def tag_sources(clean_tags: DataFrame, clean_genome_tags: DataFrame) -> DataFrame:
    """Distinct tag texts of both vocabularies, labelled User Generated, Genome System or Both."""
    u = clean_tags.select("tag").distinct().withColumns({"_u": F.lit(1), "_g": F.lit(0)})
    g = clean_genome_tags.select("tag").distinct().withColumns({"_u": F.lit(0), "_g": F.lit(1)})
    t = u.unionByName(g).groupBy("tag").agg(F.max("_u").alias("_u"), F.max("_g").alias("_g"))
    return t.select(
        "tag",
        F.when((F.col("_u") == 1) & (F.col("_g") == 1), "Both")
        .when(F.col("_u") == 1, "User Generated")
        .otherwise("Genome System")
        .alias("source"),
    )


def genre_unnest(clean_movies: DataFrame) -> DataFrame:
    """One row per movie and listed genre with its 1-based position and a standard-name flag."""
    e = clean_movies.select("movie_id", F.posexplode("genres_array").alias("p", "genre"))
    return e.select(
        "movie_id",
        (F.col("p") + 1).cast("int").alias("position"),
        "genre",
        F.col("genre").isin(*STANDARD_GENRES).alias("is_standard"),
    )


def user_rating_bands(ratings: DataFrame) -> DataFrame:
    """Per user: clean ratings per sentiment band and per star category (lower bounds inclusive)."""
    r = F.col("rating_value")
    return ratings.groupBy("user_id").agg(
        F.count_if(r >= 4.0).alias("positive"),
        F.count_if((r >= 3.0) & (r < 4.0)).alias("neutral"),
        F.count_if(r < 3.0).alias("negative"),
        F.count_if(r >= 4.5).alias("stars_5"),
        F.count_if((r >= 3.5) & (r < 4.5)).alias("stars_4"),
        F.count_if((r >= 2.5) & (r < 3.5)).alias("stars_3"),
        F.count_if((r >= 1.5) & (r < 2.5)).alias("stars_2"),
        F.count_if(r < 1.5).alias("stars_1"),
    )


def widen_genres(clean_movies: DataFrame, n: int = 5) -> DataFrame:
    """Genre list as numbered columns genre_1..genre_n, NULL-padded, extra elements dropped."""
    return clean_movies.select("movie_id", *[F.get("genres_array", i).alias(f"genre_{i + 1}") for i in range(n)])


def genre_volume_ranks(ratings: DataFrame, movie_dim: DataFrame) -> DataFrame:
    """Per primary genre: volume, reach, mean, share and global ranks by volume and by quality.

    Ratings are first reduced per (movie, user), then joined to the movie dimension; adaptive
    execution splits the hot movie's partition in that join.
    """
    mu = ratings.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating_value").alias("s"))
    j = mu.join(movie_dim.select("movie_id", "primary_genre"), "movie_id")
    g = j.groupBy("primary_genre").agg(
        F.sum("n").alias("rating_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.count_distinct("user_id").alias("user_count"),
        (F.sum("s") / F.sum("n")).alias("_mean"),
    )
    total = g.agg(F.sum("rating_count").alias("_total"))
    g = g.crossJoin(F.broadcast(total))
    return g.select(
        "primary_genre",
        F.col("rating_count").cast("bigint").alias("rating_count"),
        "movie_count",
        "user_count",
        F.round("_mean", 2).alias("avg_rating"),
        pct(F.col("rating_count"), F.col("_total")).alias("share_pct"),
        F.row_number().over(Window.orderBy(F.col("rating_count").desc(), F.col("primary_genre").asc())).alias("rank_by_volume"),
        F.row_number()
        .over(Window.orderBy(F.col("_mean").desc(), F.col("rating_count").desc(), F.col("primary_genre").asc()))
        .alias("rank_by_quality"),
    )


def monthly_change(clean_ratings: DataFrame) -> DataFrame:
    """Monthly counts and means with change against the previous month and quarter that have ratings."""
    m = clean_ratings.groupBy(F.trunc("rating_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("_avg")
    )
    m = m.withColumn("_q", F.trunc("month_start", "quarter"))
    q = m.groupBy("_q").agg(F.sum("rating_count").alias("quarter_count"))
    q = q.withColumn("qoq_change_pct", pct_change(F.col("quarter_count"), lag_of("quarter_count", [F.col("_q")])))
    prev = lag_of("rating_count", [F.col("month_start")])
    return (
        m.withColumn("prev_count", prev)
        .join(q, "_q")
        .select(
            "month_start",
            "rating_count",
            F.round("_avg", 2).alias("avg_rating"),
            "prev_count",
            pct_change(F.col("rating_count"), F.col("prev_count")).alias("mom_change_pct"),
            F.col("quarter_count").cast("bigint").alias("quarter_count"),
            "qoq_change_pct",
        )
        .orderBy("month_start")
    )


def genome_with_text(clean_scores: DataFrame, clean_genome_tags: DataFrame) -> DataFrame:
    """Clean scores inner-joined to clean genome tag text (a fixed vocabulary, broadcast)."""
    return clean_scores.select("movie_id", "tag_id", "relevance").join(
        clean_genome_tags.select("tag_id", "tag"), "tag_id"
    )


def tag_usage_full(clean_tags: DataFrame, clean_scores: DataFrame, clean_genome_tags: DataFrame) -> DataFrame:
    """Per tag text: user uses and movies beside genome movies and mean relevance (full outer join)."""
    u = clean_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("user_uses"), F.count_distinct("movie_id").alias("user_movies"))
    g = genome_with_text(clean_scores, clean_genome_tags).groupBy("tag").agg(
        F.count_distinct("movie_id").alias("genome_movies"), F.avg("relevance").alias("mean_relevance")
    )
    j = u.join(g, "tag", "full")
    return j.select(
        "tag",
        F.coalesce("user_uses", F.lit(0)).alias("user_uses"),
        F.coalesce("user_movies", F.lit(0)).alias("user_movies"),
        F.coalesce("genome_movies", F.lit(0)).alias("genome_movies"),
        "mean_relevance",
    )


def genome_top_tags(clean_scores: DataFrame, clean_genome_tags: DataFrame, k: int = 5) -> DataFrame:
    """Per movie: its ``k`` most relevant genome tags (ties by tag) as ordered structs, and its tag count."""
    s = genome_with_text(clean_scores, clean_genome_tags)
    cnt = s.groupBy("movie_id").agg(F.count(F.lit(1)).alias("tag_count"))
    top = top_k_per_key(s, ["movie_id"], [F.col("relevance").desc(), F.col("tag").asc()], k, "_r")
    arr = top.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("_r", "tag", "relevance"))).alias("_a"))
    arr = arr.select("movie_id", F.transform("_a", lambda x: F.struct(x["tag"].alias("tag"), x["relevance"].alias("relevance"))).alias("top_tags"))
    return arr.join(cnt, "movie_id").select("movie_id", "top_tags", "tag_count")


def tags_first_seen(clean_tags: DataFrame, limit: int = 100) -> DataFrame:
    """Distinct tags by earliest use (ties by text); the first ``limit`` numbered from 1.

    The global top-``limit`` is a distributed take-ordered: each task keeps its best ``limit``.
    """
    f = clean_tags.groupBy("tag").agg(F.min("tagged_at").alias("first_seen_at"))
    top = f.orderBy(F.col("first_seen_at").asc_nulls_last(), F.col("tag").asc()).limit(limit)
    w = Window.orderBy(F.col("first_seen_at").asc_nulls_last(), F.col("tag").asc())
    return top.select(F.row_number().over(w).alias("row_no"), "tag", "first_seen_at")


# Reference SQL (DuckDB dialect) over the raw tables registered as views, used to test the jobs.
VALID_RATINGS_SQL = """
WITH top AS (
  SELECT userId, movieId, "timestamp", max(rating) AS rating FROM ratings GROUP BY userId, movieId, "timestamp"
)
SELECT userId AS user_id, movieId AS movie_id, "timestamp" AS timestamp_unix, rating AS rating_value,
       CAST(to_timestamp("timestamp") AS DATE) AS rating_date
FROM top
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL AND rating IS NOT NULL
  AND userId <> 0 AND movieId <> 0 AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
  AND "timestamp" > 0 AND "timestamp" <= 1735689600
"""

RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       round(avg(rating_value), 2) AS mean_rating, round(stddev_samp(rating_value), 2) AS stddev_rating,
       quantile_disc(rating_value, 0.5) AS median_rating, min(rating_value) AS min_rating, max(rating_value) AS max_rating,
       round(100.0 * count(*) FILTER (WHERE rating_value >= 4.0) / count(*), 2) AS positive_pct
FROM v GROUP BY movie_id
"""

RATING_QUARTILES_EXACT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
r AS (SELECT movie_id, rating_value,
             row_number() OVER (PARTITION BY movie_id ORDER BY rating_value) AS rn,
             count(*) OVER (PARTITION BY movie_id) AS n
      FROM v)
SELECT movie_id, any_value(n) AS rating_count,
       max(rating_value) FILTER (WHERE rn = ceil(0.25 * n)) AS q25,
       max(rating_value) FILTER (WHERE rn = ceil(0.5 * n)) AS median,
       max(rating_value) FILTER (WHERE rn = ceil(0.75 * n)) AS q75
FROM r GROUP BY movie_id
"""

USER_RATING_BANDS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT user_id,
  count(*) FILTER (WHERE rating_value >= 4.0) AS positive,
  count(*) FILTER (WHERE rating_value >= 3.0 AND rating_value < 4.0) AS neutral,
  count(*) FILTER (WHERE rating_value < 3.0) AS negative,
  count(*) FILTER (WHERE rating_value >= 4.5) AS stars_5,
  count(*) FILTER (WHERE rating_value >= 3.5 AND rating_value < 4.5) AS stars_4,
  count(*) FILTER (WHERE rating_value >= 2.5 AND rating_value < 3.5) AS stars_3,
  count(*) FILTER (WHERE rating_value >= 1.5 AND rating_value < 2.5) AS stars_2,
  count(*) FILTER (WHERE rating_value < 1.5) AS stars_1
FROM v GROUP BY user_id
"""

USER_RECENT_ACTIVITY_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT user_id, count(*) AS total_ratings,
  count(*) FILTER (WHERE rating_date >= DATE '2024-12-02') AS ratings_30d,
  count(*) FILTER (WHERE rating_date >= DATE '2024-10-03') AS ratings_90d,
  count(*) FILTER (WHERE rating_date >= DATE '2024-01-02') AS ratings_365d,
  count(DISTINCT movie_id) FILTER (WHERE rating_date >= DATE '2024-01-02') AS distinct_movies_365d,
  max(rating_date) AS last_rating_date,
  CAST(DATE '2025-01-01' - max(rating_date) AS INTEGER) AS days_since_last
FROM v GROUP BY user_id
"""

RATING_COUNTS_COMPACT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS (SELECT movie_id, count(*) AS n FROM v GROUP BY movie_id)
SELECT movie_id, n AS rating_count,
  CASE WHEN n < 1000 THEN CAST(n AS VARCHAR)
       WHEN n < 1000000 THEN CAST((n * 10 + 500) // 1000 // 10 AS VARCHAR) || '.' || CAST((n * 10 + 500) // 1000 % 10 AS VARCHAR) || 'K'
       WHEN n < 1000000000 THEN CAST((n * 10 + 500000) // 1000000 // 10 AS VARCHAR) || '.' || CAST((n * 10 + 500000) // 1000000 % 10 AS VARCHAR) || 'M'
       ELSE CAST((n * 10 + 500000000) // 1000000000 // 10 AS VARCHAR) || '.' || CAST((n * 10 + 500000000) // 1000000000 % 10 AS VARCHAR) || 'B' END
  AS rating_count_display
FROM c
"""

GENRE_UNNEST_SQL = """
WITH m AS ({movies}), e AS (
  SELECT movie_id, unnest(range(1, len(genres_array) + 1)) AS position, unnest(genres_array) AS genre FROM m
)
SELECT movie_id, CAST(position AS INTEGER) AS position, genre,
       genre IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
                 'Film-Noir', 'Horror', 'IMAX', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western') AS is_standard
FROM e
"""

WIDEN_GENRES_SQL = """
WITH m AS ({movies})
SELECT movie_id, genres_array[1] AS genre_1, genres_array[2] AS genre_2, genres_array[3] AS genre_3,
       genres_array[4] AS genre_4, genres_array[5] AS genre_5
FROM m
"""


def _with_movies(sql: str) -> str:
    from .clean import MOVIE_GENRE_LISTS_SQL

    return sql.replace("{movies}", MOVIE_GENRE_LISTS_SQL)


GENRE_UNNEST_SQL = _with_movies(GENRE_UNNEST_SQL)
WIDEN_GENRES_SQL = _with_movies(WIDEN_GENRES_SQL)

GENRE_PAIRS_SQL = _with_movies(
    """
WITH m AS ({movies}),
e AS (SELECT movie_id, unnest(range(1, len(genres_array) + 1)) AS i, unnest(genres_array) AS g FROM m),
p AS (SELECT x.movie_id, least(x.g, y.g) AS a, greatest(x.g, y.g) AS b FROM e x JOIN e y ON x.movie_id = y.movie_id AND x.i < y.i),
"""
    + f"""v AS ({VALID_RATINGS_SQL}),
mr AS (SELECT movie_id, count(*) AS n, sum(rating_value) AS s FROM v GROUP BY movie_id)
SELECT a AS genre_a, b AS genre_b, count(DISTINCT p.movie_id) AS movie_count,
       CAST(sum(coalesce(mr.n, 0)) AS BIGINT) AS rating_count,
       sum(mr.s) / nullif(sum(coalesce(mr.n, 0)), 0) AS avg_rating
FROM p LEFT JOIN mr ON p.movie_id = mr.movie_id
GROUP BY a, b
"""
)

CLEAN_TAGS_SQL = r"""
WITH d AS (SELECT DISTINCT userId, movieId, tag, "timestamp" FROM tags),
t AS (SELECT userId, movieId, regexp_replace(tag, '^\s+|\s+$', '', 'g') AS t, "timestamp" FROM d)
SELECT userId AS user_id, movieId AS movie_id, lower(t) AS tag FROM t
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND t IS NOT NULL AND length(t) >= 3
"""

FIRST_TAGS_SQL = f"""
WITH c AS ({CLEAN_TAGS_SQL})
SELECT movie_id, count(*) AS tag_events, count(DISTINCT tag) AS distinct_tags, list_sort(list(DISTINCT tag))[1:10] AS first_tags
FROM c GROUP BY movie_id
"""

USER_DIMENSION_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT user_id, min(rating_date) AS first_rating_date, max(rating_date) AS last_rating_date,
       CAST(max(rating_date) - min(rating_date) AS BIGINT) AS user_tenure_days,
       CAST(DATE '2025-01-01' - max(rating_date) AS BIGINT) AS day_since_last_activity,
       count(*) AS lifetime_rating_count, count(DISTINCT movie_id) AS lifetime_movies_count
FROM v GROUP BY user_id
"""
