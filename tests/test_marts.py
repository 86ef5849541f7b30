"""Profiles and KPIs over small made-up rows, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.keys import md5_key
from quarry.plans.commerce import marts as M
from quarry.plans.movies import views as V


def has(row, **want):
    for name, value in want.items():
        assert row[name] == (pytest.approx(value) if isinstance(value, float) else value), name


@pytest.fixture(scope="module")
def shop(spark):
    """Customer a buys twice, b once, c never. Order o1 holds two products and has two reviews, o2 has none."""

    def table(rows, fields):
        return spark.createDataFrame(rows, fields).coalesce(1)

    def keyed(df):
        return df.withColumn("customer_key", md5_key(F.col("customer_id")))

    sales = table(
        [
            ("o1", "a", "s", "p1", 100.0, 2, 80.0, 10.0, 70.0, dt.datetime(2024, 12, 5)), ("o1", "a", "s", "p2", 100.0, 1, 10.0, 0.0, 10.0, dt.datetime(2024, 12, 5)),
            ("o2", "a", "s", "p1", 50.0, 1, 40.0, 5.0, 35.0, dt.datetime(2024, 11, 10)), ("o3", "b", "s", "p1", 30.0, 3, 30.0, 10.0, 20.0, dt.datetime(2023, 12, 31)),
        ],
        "order_id string, customer_id string, seller_key string, product_key string, total_payment_value double, item_count long, total_price double, "
        "total_freight double, contribution_margin double, order_purchase_timestamp timestamp_ntz",
    )
    customers = table(
        [("a", 2, dt.datetime(2024, 12, 5), "Active", 100), ("b", 1, dt.datetime(2023, 12, 31), "Inactive", 50), ("c", 0, None, "New", None)],
        "customer_id string, total_orders long, last_order_date timestamp_ntz, customer_status string, customer_tenure_days int",
    ).withColumns({"customer_unique_id": F.col("customer_id"), "customer_city": F.lit("x"), "customer_state": F.lit("SP"), "first_order_date": F.col("last_order_date")})
    reviews = table(
        [("r1", "o1", 5, "Positive", 1), ("r2", "o1", 1, "Negative", 3), ("r3", "o3", 4, "Positive", None)],
        "review_id string, order_id string, review_score int, review_sentiment string, response_time_days int",
    ).withColumn("review_creation_date", F.lit(None).cast("date"))
    logistics = table(
        [("o1", "a", 4, -3, "On Time"), ("o2", "a", 8, 2, "Delayed"), ("o9", "z", None, None, "Overdue")],
        "order_id string, customer_id string, total_delivery_days int, delivery_vs_estimate_days int, delivery_status string",
    ).withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")})
    return {
        "sales": keyed(sales).drop("customer_id"), "customers": keyed(customers), "reviews": reviews, "logistics": keyed(logistics).drop("customer_id"),
        "products": table([("p1", "toys"), ("p2", "toys"), ("p3", None)], "product_key string, product_category_name string").withColumns(
            {"product_id": F.col("product_key"), "product_weight_g": F.lit(1), "product_volume_cm3": F.lit(1)}
        ),
        "sellers": table([("s", "s", "x", "SP")], "seller_key string, seller_id string, seller_city string, seller_state string"),
        "orders": table([("o1", "a", "DELIVERED"), ("o2", "a", "DELIVERED"), ("o3", "b", "DELIVERED"), ("o4", "b", "CANCELED")], "order_id string, customer_id string, order_status string"),
        "items": table([("o1", "p1"), ("o1", "p1"), ("o1", "p2"), ("o2", "p1"), ("o3", "p1")], "order_id string, product_id string"),
    }


def test_customers_and_their_kpis(shop):
    view = M.vw_customer_360(shop["customers"], shop["sales"], shop["reviews"], shop["logistics"], shop["orders"])
    r = {x.customer_id: x for x in view.collect()}
    has(r["a"], total_orders=2, avg_order_value=250 / 3, total_revenue=250, total_items_ordered=4, customer_lifetime_value=115, avg_delivery_time=6, avg_review_score=3)
    has(r["b"], total_orders=1, avg_order_value=30, total_items_ordered=3, customer_lifetime_value=20, avg_delivery_time=0, avg_review_score=4)
    has(r["c"], total_orders=0, avg_order_value=0, total_revenue=0, customer_lifetime_value=0, avg_review_score=0)
    assert [r[c].customer_segment for c in "abc"] == ["Repeat", "One-Time", "One-Time"]
    k = M.kpi_customer_metrics(view).first()
    has(k, total_customers=3, active_customers_12m=1, active_customers_percentage=33.33, repeat_purchase_rate=33.33, customer_churn_rate=33.33)
    has(k, avg_customer_lifetime_value=45, total_customer_lifetime_value=135, median_customer_lifetime_value=20, avg_order_value=37.78, avg_customer_tenure_days=75)
    has(k, loyal_customers=0, repeat_customers=1, one_time_customers=2, avg_delivery_time_days=2, avg_customer_review_score=2.33)


def test_products_categories_and_their_kpis(shop):
    view = M.vm_product_performance(shop["products"], shop["sales"], shop["reviews"], shop["items"])
    r = {x.product_id: x for x in view.collect()}
    # two lines of o1 with reviews 5 and 1, one of o3 with a 4
    has(r["p1"], total_sales=180, total_units_sold=6, avg_selling_price=30, avg_review_score=16 / 5, contribution_margin_per_product=125)
    has(r["p2"], total_sales=100, total_units_sold=1, avg_selling_price=10, avg_review_score=3, contribution_margin_per_product=10)
    has(r["p3"], total_sales=0, total_units_sold=0, avg_selling_price=0, avg_review_score=0)
    k = M.kpi_product_performance(view).first()
    has(k, total_products=3, total_categories=1, top_1_product_revenue=180, best_category_revenue=280, avg_product_rating=2.07, five_star_products=0)
    has(k, low_rated_products=1, avg_selling_price=13.33, total_units_sold=7, products_without_sales=1)
    has(k, top_10_product_categories="toys, toys", top_1_product_name="toys", best_performing_category="toys")
    (c,) = M.vw_category_translation(shop["sales"], shop["products"], shop["reviews"]).collect()
    has(c, total_revenue=480, total_units=10, avg_rating=16 / 5, category_profitability=215)


def test_sales_rows_repeat_with_the_reviews_of_their_order(shop):
    wide = M.vm_sales_orders_fact(shop["sales"], shop["customers"], shop["sellers"], shop["products"], shop["logistics"], shop["reviews"])
    assert sorted((r.order_id, r.product_id, r.review_score) for r in wide.collect()) == [
        ("o1", "p1", 1), ("o1", "p1", 5), ("o1", "p2", 1), ("o1", "p2", 5), ("o2", "p1", 0), ("o3", "p1", 4),
    ]
    k = M.kpi_sales_metrics(wide, shop["orders"], growth_as_of="2024-12-31").first()
    has(k, total_revenue=480, total_orders=3, avg_order_value=80, current_month_revenue=400, previous_month_revenue=50, month_over_month_growth=700)
    has(k, current_year_revenue=450, previous_year_revenue=30, year_over_year_growth=1400, contribution_margin_pct=86, freight_share_pct=14)
    has(k, cancellation_rate=25, total_items_sold=10)


def test_delivery_review_and_seller_kpis(spark, shop):
    k = M.kpi_logistics_metrics(M.vm_delivery_performance(shop["logistics"])).first()
    has(k, total_deliveries=2, avg_delivery_time_days=6, median_delivery_time_days=6, on_time_delivery_percentage=50, delayed_delivery_percentage=50)
    has(k, total_delayed_rate=50, avg_delay_days=2, max_delay_days=2)
    view = M.vm_review_score_analysis(shop["reviews"])
    assert {(r.n_negative_reviews, r.n_positive_reviews) for r in view.collect()} == {(1, 2)}
    k = M.kpi_review_metrics(view).first()
    has(k, total_reviews=2, avg_review_score=3.33, five_star_percentage=50, four_star_percentage=50, three_star_percentage=0, one_star_percentage=50)
    has(k, positive_review_rate=100, negative_review_rate=50, avg_review_response_time_days=2, positive_sentiment_count=2, neutral_sentiment_count=0, negative_sentiment_count=1)
    sellers = spark.createDataFrame(
        [(2, 4.5, 100.0, 300.0, 4.0, 10.0, 5), (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0), (1, 3.0, 90.0, 100.0, 8.0, 5.0, 1)],
        "total_orders long, avg_review_score double, on_time_delivery_pct double, total_revenue double, avg_delivery_days double, avg_freight double, total_units_sold long",
    )
    k = M.kpi_seller_metrics(sellers).first()
    has(k, total_sellers=3, active_sellers=2, top_rated_sellers=1, punctual_sellers=1, total_seller_revenue=400, avg_revenue_per_seller=133.33, top_seller_revenue_share=75)
    has(k, avg_seller_rating=2.5, avg_seller_delivery_days=4, avg_on_time_delivery_pct=63.33, avg_freight_per_seller=5, total_seller_orders=3, total_units_sold=6)


def test_movie_and_user_profiles(spark):
    fact = spark.createDataFrame(
        [
            (1, 1, 5.0, "Positive", dt.date(2024, 12, 20)), (1, 2, 1.0, "Negative", dt.date(2024, 1, 10)),
            (2, 1, 4.0, "Positive", dt.date(2020, 1, 1)), (3, 1, 3.0, "Neutral", dt.date(2020, 1, 11)),
        ],
        "user_id long, movie_id long, rating_value double, rating_sentiment string, rating_date date",
    )
    movies = spark.createDataFrame([(1, "Drama"), (2, "War"), (3, "War")], "movie_id long, primary_genre string").withColumns(
        {"title": F.lit("t"), "title_clean": F.lit("t"), "release_year": F.lit(2000), "release_decade_label": F.lit("2000s"), "genres_array": F.array("primary_genre"), "movie_era": F.lit("e")}
    )
    tags = spark.createDataFrame([(1, 1, "b"), (1, 1, "a"), (2, 1, "a")], "user_id long, movie_id long, tag string")
    genome = spark.createDataFrame([(1, 7, 0.9), (1, 8, 0.5)], "movie_id long, tag_id long, relevance double")
    names = spark.createDataFrame([(7, "dark"), (8, "slow")], "tag_id long, tag string")
    view = V.view_movie_360(movies, fact, tags, genome, names)
    r = {x.movie_id: x for x in view.collect()}
    has(r[1], total_ratings=3, avg_rating=4, rating_stddev=1, rating_median=4, positive_ratings=2, negative_ratings=0, neutral_ratings=1, unique_raters=3)
    has(r[1], total_user_tags=3, unique_tags_count=2, unique_taggers=2, total_genome_tags=2, avg_genome_relevance=0.7, high_relevance_tags=1, overall_movie_score=0.585)
    has(r[1], top_user_tags=["a", "b"], movie_performance_tier="Highly Rated")
    has(r[2], total_ratings=1, overall_movie_score=0.123, total_user_tags=0)
    has(r[3], total_ratings=0, overall_movie_score=0, top_user_tags=[], movie_performance_tier="Niche")
    k = {x.movie_id: x for x in V.kpi_movie_performance(view).collect()}
    assert set(k) == {1, 2}
    has(k[1], pct_positive_ratings=66.7, pct_negative_ratings=0, rating_span_days=(dt.date(2024, 12, 20) - dt.date(2020, 1, 1)).days)
    has(k[1], popularity_tier="Limited (<50)", controversy_level="Mixed Reviews", rating_tier="4+ Star (4.0-4.5)")

    users = spark.createDataFrame([(1, 2, 2, 345)], "user_id long, lifetime_rating_count long, lifetime_movies_count long, user_tenure_days int").withColumns(
        {"user_type": F.lit("t"), "activity_status": F.lit("s"), "user_cohort_group": F.lit("g"), "avg_ratings_per_day": F.lit(0.1)}
    )
    view = V.view_user_360(users, fact, movies, tags)
    u = view.first()
    has(u, detailed_avg_rating=3, rating_stddev=2.83, positive_count=1, negative_count=1, pct_positive=50, ratings_last_30d=1, ratings_last_90d=1, ratings_last_year=2)
    has(u, total_tags_applied=2, movies_tagged=1, unique_tags_used=2, user_engagement_score=0.392)
    has(u, favorite_tags=["a", "b"], rating_behavior_profile="Balanced Rater", taste_diversity="Highly Diverse Tastes")
    assert [(g.genre, g.rating_count, g.avg_rating) for g in u.top_genres] == [("Drama", 1, 5.0), ("War", 1, 1.0)]
    has(V.kpi_user_engagement(view).first(), total_ratings=2, avg_rating_given=3, engagement_percentile="Bottom 50%")
