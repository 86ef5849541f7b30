"""Movie profiles and KPI tables: per movie, user, genre, genre pair, tag and day, plus a summary.

Every profile aggregates each input to the profile's grain first and then joins the small
aggregates, so ratings are never multiplied by tags or genome rows. Global rankings run on
aggregated rows (genres, tags, days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ...functions.bands import band
from ...functions.keys import fingerprint64
from ...functions.numbers import pct
from ...operators.audit import RunContext
from ...operators.dedup import top_k_per_key
from ...operators.windows import lag_of, moving_avg, pct_change, rank_by_sized
from .analytics import distinct_per_key, first_tags, genome_top_tags, summarise_ratings, tag_sources
from .marts import genre_attributes

# Genre, mood and sentiment words that classify a tag.
TAG_GENRES = (
    "action", "comedy", "drama", "thriller", "horror", "sci-fi", "romance", "documentary", "fantasy", "mystery",
    "animation", "adventure", "crime", "war", "western", "musical", "film-noir", "children",
)
TAG_MOODS = ("dark", "funny", "sad", "scary", "intense", "light", "depressing", "heartwarming", "suspenseful", "emotional")
POSITIVE_WORDS = ("great", "excellent", "amazing", "brilliant", "masterpiece", "classic", "perfect", "best", "favorite", "love")
NEGATIVE_WORDS = ("bad", "terrible", "boring", "awful", "worst", "hate", "overrated", "disappointing")


def capped_log(n: Column, scale: float) -> Column:
    """min(log10(n + 1) / scale, 1): a volume term of the weighted scores."""
    return F.least(F.log10(n + 1) / scale, F.lit(1.0))


def tag_attributes(tag: Column) -> dict[str, Column]:
    """Key, length, word count, category and sentiment of a tag text."""
    category = (
        F.when(tag.rlike(r"^\d{4}s?$"), "Decade/Year")
        .when(tag.isin(*TAG_GENRES), "Genre")
        .when(tag.isin(*TAG_MOODS), "Mood/Tone")
        .when(tag.contains("based on"), "Adaptation")
        .when(tag.rlike("director|actor|actress|star"), "People")
        .when(tag.rlike("twist|ending|plot"), "Story Element")
        .when(tag.rlike("visual|cinematography|effects"), "Technical")
        .otherwise("Descriptive")
    )
    return {
        "tag_key": fingerprint64(tag),
        "tag_length": F.length(tag).cast("bigint"),
        "word_count": F.size(F.split(tag, " ")).cast("bigint"),
        "tag_category": category,
        "tag_sentiment": F.when(tag.isin(*POSITIVE_WORDS), "Positive").when(tag.isin(*NEGATIVE_WORDS), "Negative").otherwise("Neutral/Descriptive"),
    }


def dim_tags(clean_tags: DataFrame, clean_genome_tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Union of user and genome tag texts with source, length, word count, category and sentiment."""
    about = tag_attributes(F.col("tag"))
    return tag_sources(clean_tags, clean_genome_tags).select(
        about.pop("tag_key").alias("tag_key"),
        F.col("tag").alias("tag_name"),
        F.col("source").alias("tag_source"),
        *(c.alias(name) for name, c in about.items()),
        ctx.as_of_ts.alias("created_at"),
        ctx.as_of_ts.alias("updated_at"),
    )


def rating_profile(fact: DataFrame, key: str) -> DataFrame:
    """Rating statistics per ``key`` (movie or user) over the rating fact."""
    counts = fact.groupBy(key, "rating_value", "rating_sentiment").agg(
        F.count(F.lit(1)).alias("n"), F.min("rating_date").alias("_first"), F.max("rating_date").alias("_last")
    )

    def felt(sentiment: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("rating_sentiment") == sentiment, F.col("n"))), F.lit(0)).alias(f"{sentiment.lower()}_ratings")

    s = summarise_ratings(
        counts, key, felt("Positive"), felt("Negative"), felt("Neutral"),
        F.min("_first").alias("first_rating_date"), F.max("_last").alias("last_rating_date"),
    )
    other, name = ("user_id", "unique_raters") if key == "movie_id" else ("movie_id", "unique_movies")
    return s.join(distinct_per_key(fact, key, other, name), key).select(
        key, F.col("total").alias("total_ratings"), F.round("mean", 2).alias("avg_rating"), F.round("stddev", 2).alias("rating_stddev"),
        F.col("median").alias("rating_median"), "positive_ratings", "negative_ratings", "neutral_ratings", name, "first_rating_date", "last_rating_date",
    )


def view_movie_360(movies: DataFrame, fact: DataFrame, tags: DataFrame, genome: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Per movie: rating statistics, first ten tags, top five genome tags, tier and a performance score.

    Score = .5·mean/5 + .3·min(log10(n+1)/4, 1) + .2·mean genome relevance, missing terms as 0.
    """
    rp = rating_profile(fact, "movie_id")
    tg = first_tags(tags).withColumnRenamed("tag_events", "total_user_tags").withColumnRenamed("distinct_tags", "unique_tags_count")
    taggers = tags.groupBy("movie_id").agg(F.count_distinct("user_id").alias("unique_taggers"))
    gt = genome_top_tags(genome, genome_tags).withColumnRenamed("tag_count", "total_genome_tags")
    gr = genome.groupBy("movie_id").agg(
        F.round(F.avg("relevance"), 3).alias("avg_genome_relevance"), F.count_if(F.col("relevance") >= 0.8).alias("high_relevance_tags")
    )
    m = movies.select("movie_id", "title", "title_clean", "release_year", "release_decade_label", "primary_genre", "genres_array", "movie_era")
    j = m.join(rp, "movie_id", "left").join(tg, "movie_id", "left").join(taggers, "movie_id", "left").join(gt, "movie_id", "left").join(gr, "movie_id", "left")
    n = F.coalesce(F.col("total_ratings"), F.lit(0))
    mean = F.col("avg_rating")
    tier = (
        F.when((mean >= 4.0) & (n >= 100), "Highly Rated Popular")
        .when(mean >= 4.0, "Highly Rated")
        .when(n >= 1000, "Very Popular")
        .when(n >= 100, "Popular")
        .otherwise("Niche")
    )
    score = (
        F.lit(0.5) * F.coalesce(mean / 5, F.lit(0.0))
        + F.lit(0.3) * capped_log(n, 4.0)
        + F.lit(0.2) * F.coalesce(F.col("avg_genome_relevance"), F.lit(0.0))
    )
    zeros = ["positive_ratings", "negative_ratings", "neutral_ratings", "unique_raters", "total_user_tags", "unique_taggers", "unique_tags_count", "total_genome_tags", "high_relevance_tags"]
    return j.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in zeros}).withColumns(
        {
            "total_ratings": n.cast("bigint"),
            "top_user_tags": F.coalesce(F.col("first_tags"), F.array().cast("array<string>")),
            "movie_performance_tier": tier,
            "overall_movie_score": F.round(score, 3),
        }
    ).drop("first_tags")


def popularity_tier(n: Column) -> Column:
    tiers = [(10000, "Blockbuster (10K+)"), (5000, "Major Hit (5K+)"), (1000, "Very Popular (1K+)"), (500, "Popular (500+)"), (100, "Moderate (100+)"), (50, "Niche (50+)")]
    return band(n, tiers, "Limited (<50)")


def movie_tiers(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Popularity tier and mean rating of each rated movie, from its ratings alone."""
    counts = fact.groupBy("movie_id").agg(F.count("*").alias("n"), F.round(F.avg(F.col("rating_value").cast("double")), 2).alias("avg_rating"))
    return counts.join(movies.select("movie_id"), "movie_id").select("movie_id", popularity_tier(F.col("n")).alias("popularity_tier"), "avg_rating")


def kpi_movie_performance(m360: DataFrame) -> DataFrame:
    """Rated movies: positive and negative percent, popularity, controversy and rating tiers, rating span."""
    r = m360.filter(F.col("total_ratings") > 0)
    n = F.col("total_ratings")
    return r.select(
        "movie_id", "title_clean", "release_year", F.col("release_decade_label").alias("release_decade"), "primary_genre",
        "total_ratings", "avg_rating", "rating_stddev", "rating_median", "unique_raters",
        F.round(F.lit(100.0) * F.col("positive_ratings") / n, 1).alias("pct_positive_ratings"),
        F.round(F.lit(100.0) * F.col("negative_ratings") / n, 1).alias("pct_negative_ratings"),
        popularity_tier(n).alias("popularity_tier"),
        band(F.col("rating_stddev"), [(1.5, "Highly Controversial"), (1.2, "Somewhat Controversial"), (1.0, "Mixed Reviews")], "Consensus").alias("controversy_level"),
        band(F.col("avg_rating"), [(4.5, "5 Star (4.5+)"), (4.0, "4+ Star (4.0-4.5)"), (3.5, "3.5+ Star"), (3.0, "3+ Star"), (2.5, "2.5+ Star")], "Below 2.5 Star").alias("rating_tier"),
        F.col("overall_movie_score").alias("composite_score"),
        "movie_performance_tier",
        F.datediff("last_rating_date", "first_rating_date").cast("bigint").alias("rating_span_days"),
    )


def view_user_360(users: DataFrame, fact: DataFrame, movies: DataFrame, tags: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per user: sentiment and recent counts, top five primary genres, first ten tags, bands and a score.

    Score = .4·min(log10(n+1)/3, 1) + .3·(rated in the last year) + .3·min(tenure/3650, 1).
    """
    d = F.col("rating_date")
    today = ctx.as_of_date
    rp = rating_profile(fact, "user_id").select(
        "user_id", F.col("total_ratings").alias("detailed_rating_count"), F.col("avg_rating").alias("detailed_avg_rating"),
        "rating_stddev", F.col("positive_ratings").alias("positive_count"), F.col("negative_ratings").alias("negative_count"),
        F.col("neutral_ratings").alias("neutral_count"),
    )
    recent = fact.groupBy("user_id").agg(
        F.count_if(d >= F.date_sub(today, 30)).alias("ratings_last_30d"),
        F.count_if(d >= F.date_sub(today, 90)).alias("ratings_last_90d"),
        F.count_if(d >= F.date_sub(today, 365)).alias("ratings_last_year"),
    )
    ug = fact.select("user_id", "movie_id", "rating_value").join(movies.select("movie_id", "primary_genre"), "movie_id")
    ug = ug.groupBy("user_id", "primary_genre").agg(F.count(F.lit(1)).alias("rating_count"), F.round(F.avg(F.col("rating_value").cast("double")), 2).alias("avg_rating"))
    top = top_k_per_key(ug, ["user_id"], [F.col("rating_count").desc(), F.col("primary_genre").asc()], 5, "_r")
    tg = top.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("_r", F.col("primary_genre").alias("genre"), "rating_count", "avg_rating"))).alias("_g"))
    tg = tg.select("user_id", F.transform("_g", lambda x: F.struct(x["genre"].alias("genre"), x["rating_count"].alias("rating_count"), x["avg_rating"].alias("avg_rating"))).alias("top_genres"))
    ut = tags.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_tags_applied"), F.count_distinct("movie_id").alias("movies_tagged"), F.count_distinct("tag").alias("unique_tags_used")
    )
    dt = tags.select("user_id", "tag").distinct()
    fav = top_k_per_key(dt, ["user_id"], [F.col("tag").asc()], 10, "_r").groupBy("user_id").agg(F.array_sort(F.collect_list("tag")).alias("favorite_tags"))
    j = users.join(rp, "user_id", "left").join(recent, "user_id", "left").join(tg, "user_id", "left").join(ut, "user_id", "left").join(fav, "user_id", "left")
    n = F.col("lifetime_rating_count")
    active = F.when(F.col("ratings_last_year") > 0, 1.0).when(F.col("ratings_last_90d") > 0, 0.5).otherwise(0.0)
    score = F.lit(0.4) * capped_log(n, 3.0) + F.lit(0.3) * active + F.lit(0.3) * F.least(F.col("user_tenure_days") / 3650, F.lit(1.0))
    return j.withColumns(
        {
            "pct_positive": F.round(F.lit(100.0) * F.col("positive_count") / F.col("detailed_rating_count"), 1),
            "total_tags_applied": F.coalesce("total_tags_applied", F.lit(0)),
            "movies_tagged": F.coalesce("movies_tagged", F.lit(0)),
            "unique_tags_used": F.coalesce("unique_tags_used", F.lit(0)),
            "rating_behavior_profile": band(F.col("detailed_avg_rating"), [(4.0, "Generous Rater"), (3.5, "Positive Rater"), (3.0, "Balanced Rater"), (2.5, "Critical Rater")], "Harsh Critic"),
            "taste_diversity": band(F.col("rating_stddev"), [(1.5, "Highly Diverse Tastes"), (1.0, "Diverse Tastes")], "Consistent Tastes"),
            "user_engagement_score": F.round(score, 3),
        }
    )


def kpi_user_engagement(u360: DataFrame) -> DataFrame:
    """Renamed projection of the user profile with fixed rating-count bands called percentiles."""
    n = F.col("lifetime_rating_count")
    return u360.select(
        "user_id", "user_type", "activity_status", "user_cohort_group",
        n.alias("total_ratings"), F.col("lifetime_movies_count").alias("unique_movies_rated"), F.col("user_tenure_days").alias("tenure_days"),
        "avg_ratings_per_day", F.col("detailed_avg_rating").alias("avg_rating_given"), "rating_stddev",
        F.col("positive_count").alias("positive_ratings_given"), F.col("negative_count").alias("negative_ratings_given"),
        F.col("neutral_count").alias("neutral_ratings_given"), F.col("pct_positive").alias("pct_positive_ratings"),
        "ratings_last_30d", "ratings_last_90d", "ratings_last_year", "rating_behavior_profile", "taste_diversity", "user_engagement_score",
        band(n, [(2000, "Top 1% (Power Users)"), (1000, "Top 5%"), (500, "Top 10%"), (200, "Top 25%"), (100, "Top 50%")], "Bottom 50%").alias("engagement_percentile"),
    )


def view_genre_analysis(fact: DataFrame, movies: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per primary genre: attributes, statistics, positive share, recent movies and ratings, four ranks,
    bands, trend and health.

    A recent movie is a rated one released at most 5 (or 10) calendar years before the run's year.
    Health = .4·mean/5 + .3·min(log10(n+1)/6, 1) + .3·(share of its ratings in the last 5 years).
    """
    today = ctx.as_of_date
    y5, y10 = F.add_months(today, -60), F.add_months(today, -120)
    year = int(ctx.as_of[:4])
    genre_of = movies.select("movie_id", F.col("primary_genre").alias("genre"), "release_year")
    d, r, n = F.col("rating_date"), F.col("rating_value").cast("double"), F.col("n")
    # at most thirty rows per movie, then per genre
    per_movie = fact.groupBy("movie_id", "rating_value", (d >= y5).alias("in5"), (d >= y10).alias("in10")).agg(F.count(F.lit(1)).alias("n")).join(genre_of, "movie_id")
    counts = per_movie.groupBy("genre", "rating_value", "in5", "in10").agg(F.sum("n").alias("n"))
    recent = F.sum(F.when(F.col("in5"), n))
    g = summarise_ratings(
        counts, "genre", F.coalesce(recent, F.lit(0)).alias("ratings_last_5yr"), F.coalesce(F.sum(F.when(F.col("in10"), n)), F.lit(0)).alias("ratings_last_10yr"),
        F.round(F.try_divide(F.sum(F.when(F.col("in5"), n * r)), recent), 2).alias("avg_rating_last_5yr"),
        F.sum(F.when(r >= 4.0, n).otherwise(0)).alias("positive_ratings"), F.sum(F.when(r < 3.0, n).otherwise(0)).alias("negative_ratings"),
    )
    released = per_movie.select("movie_id", F.col("genre").alias("_g"), "release_year").distinct().groupBy("_g").agg(
        F.count("movie_id").alias("total_movies"),
        F.count_if(F.col("release_year") >= year - 10).alias("movies_last_10yr"), F.count_if(F.col("release_year") >= year - 5).alias("movies_last_5yr"),
    )
    users = fact.select("movie_id", "user_id").distinct().join(genre_of, "movie_id")
    g = g.join(released, F.col("genre").eqNullSafe(F.col("_g"))).drop("_g")
    g = g.join(distinct_per_key(users, "genre", "user_id", "unique_users").withColumnRenamed("genre", "_g"), F.col("genre").eqNullSafe(F.col("_g"))).drop("_g")
    g = g.select(
        "genre", F.col("total").alias("total_ratings"), "total_movies", "unique_users", F.round("mean", 2).alias("avg_rating"),
        F.round("stddev", 2).alias("rating_stddev"), F.col("median").alias("rating_median"), "ratings_last_5yr", "ratings_last_10yr", "avg_rating_last_5yr",
        "movies_last_5yr", "movies_last_10yr", "positive_ratings", "negative_ratings",
        F.round(F.lit(100.0) * F.col("positive_ratings") / F.col("total"), 1).alias("pct_positive"),
        F.round(F.col("total") / F.col("total_movies"), 1).alias("avg_ratings_per_movie"),
    )

    def rank(*order):
        return F.row_number().over(Window.orderBy(*order, F.col("genre").asc()))

    g = g.withColumns(
        {
            "rank_by_volume": rank(F.col("total_ratings").desc()),
            "rank_by_quality": rank(F.col("avg_rating").desc()),
            "rank_by_movies": rank(F.col("total_movies").desc()),
            "rank_by_users": rank(F.col("unique_users").desc()),
        }
    )
    share5 = F.col("ratings_last_5yr") / F.col("total_ratings")
    health = F.lit(0.4) * F.col("avg_rating") / 5 + F.lit(0.3) * capped_log(F.col("total_ratings"), 6.0) + F.lit(0.3) * share5
    return g.withColumns(
        {
            "quality_tier": band(F.col("avg_rating"), [(3.8, "High Quality"), (3.5, "Good Quality"), (3.0, "Average Quality")], "Below Average"),
            "popularity_tier": band(F.col("total_ratings"), [(1000000, "Mega Popular"), (500000, "Very Popular"), (100000, "Popular")], "Niche"),
            "rating_trend": F.when(F.col("avg_rating_last_5yr") > F.col("avg_rating") + 0.1, "Improving")
            .when(F.col("avg_rating_last_5yr") < F.col("avg_rating") - 0.1, "Declining")
            .otherwise("Stable"),
            "genre_health_score": F.round(health, 3),
        }
        | genre_attributes(F.col("genre"))
    )


def kpi_genre_performance(ga: DataFrame) -> DataFrame:
    """Per genre: market share, recent shares, health band and a quality/volume quadrant."""
    tot = ga.agg(F.sum("total_ratings").alias("_all"), F.sum("ratings_last_5yr").alias("_all5"), F.sum("total_movies").alias("_m"))
    j = ga.crossJoin(F.broadcast(tot))
    q = F.col("avg_rating") >= 3.7
    v = F.col("total_ratings") >= 500000
    return j.select(
        "genre", "total_ratings", "total_movies", "unique_users", "avg_rating", "rank_by_volume", "rank_by_quality",
        pct(F.col("total_ratings"), F.col("_all")).alias("market_share_pct"),
        pct(F.col("ratings_last_5yr"), F.col("_all5")).alias("recent_market_share_pct"),
        pct(F.col("ratings_last_5yr"), F.col("total_ratings")).alias("recent_activity_pct"),
        pct(F.col("total_movies"), F.col("_m")).alias("catalog_share_pct"),
        "genre_health_score",
        band(F.col("genre_health_score"), [(0.8, "Thriving"), (0.6, "Healthy"), (0.4, "Moderate"), (0.2, "Struggling")], "Declining").alias("health_status"),
        F.when(q & v, "Stars (High Quality, High Volume)")
        .when(q, "Question Marks (High Quality, Low Volume)")
        .when(v, "Cash Cows (Lower Quality, High Volume)")
        .otherwise("Dogs (Lower Quality, Low Volume)")
        .alias("strategic_position"),
        "rating_trend",
    )


def kpi_genre_combinations(movies: DataFrame, ratings: DataFrame, ctx: RunContext = RunContext(), min_ratings: int = 50) -> DataFrame:
    """Genre pairs with at least ``min_ratings`` ratings: statistics, tiers, share, trend and synergy.

    Synergy = .5·mean/5 + .3·min(log10(n+1)/5, 1) + .2·min(movies/50, 1).
    """
    from .analytics import genre_pairs, movie_genre_pairs

    recent_year = int(ctx.as_of[:4]) - 5
    p = genre_pairs(movies, ratings)
    pairs = movie_genre_pairs(movies, "release_year")  # a genre listed twice counts twice, as in the totals
    rec = pairs.distinct().groupBy("genre_a", "genre_b").agg(F.count_if(F.col("release_year") >= recent_year).alias("recent_movies_5yr"))
    pos = ratings.groupBy("movie_id").agg(F.count_if(F.col("rating_value") >= 4.0).alias("_pos"))
    pp = pairs.select("movie_id", "genre_a", "genre_b").join(pos, "movie_id").groupBy("genre_a", "genre_b").agg(F.sum("_pos").alias("_pos"))
    k = p.filter(F.col("rating_count") >= min_ratings).join(rec, ["genre_a", "genre_b"], "left").join(pp, ["genre_a", "genre_b"], "left")
    tot = k.agg(F.sum("rating_count").alias("_all"))
    k = k.crossJoin(F.broadcast(tot))
    n, m, mean = F.col("rating_count"), F.col("movie_count"), F.col("avg_rating")
    pos_pct = F.lit(100.0) * F.coalesce(F.col("_pos"), F.lit(0)) / n
    synergy = F.lit(0.5) * mean / 5 + F.lit(0.3) * capped_log(n, 5.0) + F.lit(0.2) * F.least(m / 50, F.lit(1.0))
    return k.select(
        F.concat_ws(" + ", "genre_a", "genre_b").alias("genre_combination"), "genre_a", "genre_b",
        m.alias("total_movies"), n.alias("total_ratings"), F.round(mean, 2).alias("avg_rating"),
        pct(n, F.col("_all")).alias("share_of_combo_ratings_pct"),
        F.coalesce("recent_movies_5yr", F.lit(0)).alias("recent_movies_5yr"),
        F.round(pos_pct, 1).alias("pct_positive"),
        F.when((mean >= 4.0) & (n >= 10000), "Premium Combo (High Quality, High Volume)").when((mean >= 4.0) & (n >= 1000), "High Quality Combo")
        .when((mean >= 3.7) & (n >= 10000), "Popular & Good Combo").when(mean >= 3.7, "Good Quality Combo")
        .when(n >= 10000, "Very Popular Combo").when(n >= 1000, "Popular Combo").otherwise("Niche Combo").alias("combo_tier"),
        band(mean, [(3.8, "Strong Synergy"), (3.5, "Good Synergy"), (3.2, "Moderate Synergy")], "Weak Synergy").alias("synergy_level"),
        F.when((mean >= 3.8) & (n >= 5000), "Market Leader").when(mean >= 3.8, "Quality Niche").when(n >= 5000, "Mass Market").otherwise("Emerging").alias("market_position"),
        F.when(F.coalesce("recent_movies_5yr", F.lit(0)) >= m * 0.5, "Trending Up").when(F.coalesce("recent_movies_5yr", F.lit(0)) >= m * 0.3, "Stable").otherwise("Declining").alias("trend"),
        band(pos_pct, [(70, "Highly Favorable"), (60, "Favorable"), (50, "Mixed")], "Challenging").alias("audience_reception"),
        F.round(synergy, 3).alias("synergy_score"),
    )


def view_tag_intelligence(tag_fact: DataFrame, genome: DataFrame, genome_tags: DataFrame, ratings: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per tag: attributes, user and genome statistics, tagged movies' mean rating weighted by tag events,
    ranks and bands.

    Each of the five global ranks numbers a slim table of tags over range partitions (``rank_by_sized``).

    The many-to-many tag-to-rating link is reduced first: ratings to (count, sum) per movie, tag
    events to a count per (tag, movie); the weighted mean is then a ratio of sums.
    ``ratings_for_tagged_movies`` counts each rating once however often its movie was tagged.
    Score = .3·min(log10(uses+1)/3, 1) + .4·relevance + .3·min(movies/100, 1).
    """
    today = ctx.as_of_date
    d = F.to_date("tagged_at")
    u = tag_fact.groupBy("tag").agg(
        F.count(F.lit(1)).alias("user_tag_uses"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("movie_id").alias("movies_tagged"), F.min(d).alias("first_used"), F.max(d).alias("last_used"),
        F.count_if(d >= F.date_sub(today, 90)).alias("uses_last_90d"), F.count_if(d >= F.date_sub(today, 365)).alias("uses_last_year"),
        F.min("tag_type").alias("tag_type"),  # a text has one type
    )
    tm = tag_fact.groupBy("tag", "movie_id").agg(F.count(F.lit(1)).alias("_e"))
    mr = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating_value").alias("_s"))
    wr = tm.join(mr, "movie_id").groupBy("tag").agg(
        (F.sum(F.col("_e") * F.col("_s")) / F.sum(F.col("_e") * F.col("_n"))).alias("avg_rating_of_tagged_movies"), F.sum("_n").alias("ratings_for_tagged_movies")
    )
    g = genome.join(genome_tags.select("tag_id", "tag"), "tag_id").groupBy("tag").agg(
        F.round(F.avg("relevance"), 3).alias("genome_avg_relevance"), F.round(F.stddev("relevance"), 3).alias("genome_relevance_stddev"),
        F.count_distinct("movie_id").alias("genome_movies"), F.count_if(F.col("relevance") >= 0.8).alias("high_relevance_count"),
    )
    listed = genome_tags.select("tag").distinct().withColumn("_listed", F.lit(True))
    j = u.join(g, "tag", "full").join(wr, "tag", "left").join(listed, "tag", "left")
    counts = ("user_tag_uses", "unique_users", "movies_tagged", "uses_last_90d", "uses_last_year", "genome_movies", "high_relevance_count", "ratings_for_tagged_movies")
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
    source = F.when(F.col("_listed") & (F.col("user_tag_uses") > 0), "Both").when(F.col("_listed"), "Genome System").otherwise("User Generated")
    about = {"tag_source": source, "tag_type": F.coalesce("tag_type", F.lit("descriptive")), "total_movie_coverage": F.col("movies_tagged") + F.col("genome_movies")}
    j = j.withColumns(about | tag_attributes(F.col("tag"))).drop("_listed")

    ranks = {
        "rank_by_usage": "user_tag_uses", "rank_by_relevance": "genome_avg_relevance", "rank_by_movies": "movies_tagged",
        "rank_by_users": "unique_users", "rank_by_quality": "avg_rating_of_tagged_movies",
    }
    j = rank_by_sized(j, "tag", ranks)
    score = F.lit(0.3) * capped_log(F.col("user_tag_uses"), 3.0) + F.lit(0.4) * F.coalesce("genome_avg_relevance", F.lit(0.0)) + F.lit(0.3) * F.least(F.col("movies_tagged") / 100, F.lit(1.0))
    rel = F.col("genome_avg_relevance")
    return j.withColumns(
        {
            "avg_rating_of_tagged_movies": F.round("avg_rating_of_tagged_movies", 2),
            "popularity_level": band(F.col("user_tag_uses"), [(1000, "Very Popular"), (100, "Popular"), (20, "Moderately Used")], "Niche"),
            "relevance_level": F.when(rel >= 0.8, "Highly Relevant").when(rel >= 0.5, "Moderately Relevant").when(rel >= 0.2, "Somewhat Relevant").when(rel.isNotNull(), "Low Relevance").otherwise("Not in Genome"),
            "activity_level": F.when(F.col("uses_last_90d") > 0, "Recently Active").when(F.col("uses_last_year") > 0, "Active").when(F.col("last_used").isNotNull(), "Historical").otherwise("Genome Only"),
            "tag_score": F.round(score, 3),
        }
    )


def kpi_tag_analytics(ti: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per tag: uses per user and movie, recent shares, segment, lifecycle stage and days since last use."""
    uses, rel = F.col("user_tag_uses"), F.col("genome_avg_relevance")
    return ti.select(
        "tag", "user_tag_uses", "unique_users", "movies_tagged", "genome_avg_relevance", "tag_score",
        F.round(F.try_divide(uses.cast("double"), F.col("unique_users")), 2).alias("uses_per_user"),
        F.round(F.try_divide(uses.cast("double"), F.col("movies_tagged")), 2).alias("uses_per_movie"),
        pct(F.col("uses_last_90d"), uses).alias("pct_uses_last_90d"),
        pct(F.col("uses_last_year"), uses).alias("pct_uses_last_year"),
        F.when((uses >= 100) & (rel >= 0.7), "Popular & Relevant").when((uses >= 100) & (rel < 0.7), "Popular but Less Relevant")
        .when((uses < 100) & (rel >= 0.7), "Niche but Relevant").when(rel.isNull() & (uses >= 100), "Popular (No Genome Data)")
        .when(rel.isNull(), "Niche (No Genome Data)").otherwise("Niche & Less Relevant").alias("tag_segment"),
        F.when((F.col("uses_last_90d") > 0) & (uses < 50), "Emerging").when((F.col("uses_last_90d") > 0) & (uses >= 50), "Growing")
        .when((F.col("uses_last_year") > 0) & (F.col("uses_last_90d") == 0), "Mature").when(F.col("last_used").isNotNull(), "Declining")
        .otherwise("Genome Only").alias("lifecycle_stage"),
        F.datediff(ctx.as_of_date, F.col("last_used")).cast("bigint").alias("days_since_last_use"),
    )


def kpi_time_series(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily series over all days with ratings, in the calendar or not: counts, means, 7- and 30-row averages,
    day/week/month/quarter change, trend and activity labels.

    Monthly and quarterly means average the rounded daily means. The day series is small, so its
    ordered windows run after aggregation.
    """
    day = fact.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.round(F.avg(F.col("rating_value").cast("double")), 2).alias("avg_rating"),
        F.count_distinct("user_id").alias("unique_users"), F.count_distinct("movie_id").alias("unique_movies"),
    )
    cal = F.broadcast(dim_date.select(F.col("date_day").alias("rating_date"), "year", "month", "quarter", "day_name", "is_weekend"))
    d = day.join(cal, "rating_date", "left").withColumns(
        {
            "year": F.coalesce("year", F.year("rating_date")), "month": F.coalesce("month", F.month("rating_date")),
            "quarter": F.coalesce("quarter", F.quarter("rating_date")), "day_name": F.coalesce("day_name", F.date_format("rating_date", "EEEE")),
            "is_weekend": F.coalesce("is_weekend", F.dayofweek("rating_date").isin(1, 7)),
        }
    )
    o = [F.col("rating_date")]
    d = d.withColumns(
        {
            "ma_7day_ratings": F.round(moving_avg("total_ratings", o, 7), 2),
            "ma_30day_ratings": F.round(moving_avg("total_ratings", o, 30), 2),
            "ma_7day_avg_rating": F.round(moving_avg("avg_rating", o, 7), 2),
            "prev_day_ratings": lag_of("total_ratings", o, 1),
            "prev_week_ratings": lag_of("total_ratings", o, 7),
        }
    )
    d = d.withColumns(
        {
            "day_over_day_change": F.col("total_ratings") - F.col("prev_day_ratings"),
            "day_over_day_pct": pct_change(F.col("total_ratings"), F.col("prev_day_ratings")),
            "week_over_week_change": F.col("total_ratings") - F.col("prev_week_ratings"),
            "week_over_week_pct": pct_change(F.col("total_ratings"), F.col("prev_week_ratings")),
        }
    )
    mon = d.groupBy("year", "month").agg(F.sum("total_ratings").alias("month_ratings"), F.round(F.avg("avg_rating"), 2).alias("month_avg_rating"))
    mon = mon.withColumn("month_over_month_pct", pct_change(F.col("month_ratings"), lag_of("month_ratings", [F.col("year"), F.col("month")])))
    qtr = d.groupBy("year", "quarter").agg(F.sum("total_ratings").alias("quarter_ratings"), F.round(F.avg("avg_rating"), 2).alias("quarter_avg_rating"))
    qtr = qtr.withColumn("quarter_over_quarter_pct", pct_change(F.col("quarter_ratings"), lag_of("quarter_ratings", [F.col("year"), F.col("quarter")])))
    d = d.join(F.broadcast(mon), ["year", "month"]).join(F.broadcast(qtr), ["year", "quarter"])
    ma7, ma30 = F.col("ma_7day_ratings"), F.col("ma_30day_ratings")
    return d.withColumns(
        {
            "trend_direction": F.when(ma7 > ma30 * 1.1, "Strong Upward").when(ma7 > ma30 * 1.05, "Upward")
            .when(ma7 < ma30 * 0.9, "Strong Downward").when(ma7 < ma30 * 0.95, "Downward").otherwise("Stable"),
            "activity_level": F.when(F.col("total_ratings") >= ma30 * 1.5, "Very High").when(F.col("total_ratings") >= ma30 * 1.2, "High")
            .when(F.col("total_ratings") >= ma30 * 0.8, "Normal").when(F.col("total_ratings") >= ma30 * 0.5, "Low").otherwise("Very Low"),
        }
    ).drop("prev_day_ratings", "prev_week_ratings").orderBy("rating_date")


def kpi_executive_summary(fact: DataFrame, movie_tiers: DataFrame, users: DataFrame, genre_kpi: DataFrame, series: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row: totals, 30- and 90-day activity, user and movie tier counts, top genres, latest trend.

    ``movie_tiers`` has a row per rated movie, ``users`` one per user with its ``user_type``; the latest
    trend is the last day's label.
    """
    today = ctx.as_of_date
    d = F.col("rating_date")
    t = fact.agg(
        F.count(F.lit(1)).alias("total_ratings"), F.count_distinct("user_id").alias("total_users"), F.count_distinct("movie_id").alias("total_rated_movies"),
        F.round(F.avg(F.col("rating_value").cast("double")), 2).alias("overall_avg_rating"),
        F.count_if(d >= F.date_sub(today, 30)).alias("ratings_last_30d"), F.count_if(d >= F.date_sub(today, 90)).alias("ratings_last_90d"),
        F.count_distinct(F.when(d >= F.date_sub(today, 30), F.col("user_id"))).alias("active_users_30d"),
        F.count_distinct(F.when(d >= F.date_sub(today, 90), F.col("user_id"))).alias("active_users_90d"),
    )
    u = users.agg(*[F.count_if(F.col("user_type") == v).alias(a) for v, a in (("Super Power User", "super_power_users"), ("Power User", "power_users"), ("Heavy User", "heavy_users"), ("Regular User", "regular_users"), ("Casual User", "casual_users"), ("Light User", "light_users"))])
    m = movie_tiers.agg(*[F.count_if(F.col("popularity_tier") == v).alias(a) for v, a in (("Blockbuster (10K+)", "blockbuster_movies"), ("Major Hit (5K+)", "major_hit_movies"), ("Very Popular (1K+)", "very_popular_movies"))], F.count_if(F.col("avg_rating") >= 4.0).alias("highly_rated_movies"))

    def top_genres(order_col: str, name: str) -> DataFrame:
        top = genre_kpi.orderBy(F.col(order_col).desc(), F.col("genre").asc()).limit(10)
        return top.agg(F.array_sort(F.collect_list(F.struct((-F.col(order_col)).alias("k"), F.col("genre").alias("g")))).alias("_a")).select(
            F.transform("_a", lambda x: x["g"]).alias(name)
        )

    latest = series.orderBy(F.col("rating_date").desc()).limit(1).select(F.col("trend_direction").alias("latest_trend"), F.col("rating_date").alias("latest_rating_date"))
    return (
        t.crossJoin(u).crossJoin(m).crossJoin(top_genres("total_ratings", "top_genres_by_volume")).crossJoin(top_genres("avg_rating", "top_genres_by_quality"))
        .crossJoin(latest).withColumn("summary_generated_at", ctx.as_of_ts)
    )
