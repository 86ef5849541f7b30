import datetime as dt
from quarry.plans.commerce import clean as C
from quarry.plans.commerce import marts as M

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"


def test_orders_parse_dedup_and_ordering(spark):
    good = ("2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-02 10:00:00", "2017-01-05 10:00:00", "2017-01-10 00:00:00")
    rows = [
        ("a", "c1", "delivered") + good,
        ("a", "c1", "shipped", "2016-12-31 10:00:00") + good[1:],
        ("b", "c2", " Delivered ", "2017-02-30 10:00:00") + good[1:],
        ("c", "c3", "delivered", "2017-01-06 10:00:00") + good[1:],
        ("d", "c4", "delivered", "31/12/2017 18:00") + good[1:],
        ("e", "", "delivered") + good,
        ("f", "c5", "canceled") + good,
    ]
    df = spark.createDataFrame(rows, ORDERS)
    got = {r.order_id: r for r in C.silver_orders(df).collect()}
    assert set(got) == {"a", "f"}
    assert got["a"].order_status == "DELIVERED" and got["a"].order_purchase_timestamp == dt.datetime(2017, 1, 1, 10)
    kept = {r.order_id for r in C.kept_orders(C.silver_orders(df)).collect()}
    assert kept == {"a"}


def test_order_items_dates_and_keys(spark):
    rows = [("o", "1", "p", "s", "9/19/2017 9:45", 10.0, 1.0), ("o", "1", "p", "s", "09/20/2017 09:45", 11.0, 1.0),
            ("o", "2", "p", "s", "2017-09-19 09:45:00", 12.0, 1.0), ("o", "0", "p", "s", "9/19/2017 9:45", 1.0, 1.0),
            ("o", "x", "p", "s", "9/19/2017 9:45", 1.0, 1.0), ("o", "3", None, "s", "9/19/2017 9:45", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double")
    got = {r.order_item_id: r for r in C.silver_order_items(df).collect()}
    assert set(got) == {"1", "2"}
    assert got["1"].shipping_limit_date == dt.datetime(2017, 9, 20, 9, 45) and got["1"].price == 11.0
    assert got["2"].shipping_limit_date is None


def test_reviews_sentinels_and_latest(spark):
    rows = [("r1", "o1", 5, " N/A ", "line one\nline \"two\"", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
            ("r1", "o1", 4, "t", None, "2018-01-01 00:00:00", "2018-01-03 10:00:00"),
            ("r2", "o2", 6, "x", "y", "2018-01-01 00:00:00", None), ("r3", "o3", 3, "none", "", "2018-02-30 00:00:00", None),
            ("r4", "o4", 1, "null", " ok ", "2018-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score bigint, review_comment_title string, review_comment_message string, review_creation_date string, review_answer_timestamp string")
    got = {r.review_id: r for r in C.silver_reviews(df).collect()}
    assert set(got) == {"r1", "r4"}
    assert got["r1"].review_score == 4 and got["r1"].review_comment_title == "t"
    assert got["r4"].review_comment_title is None and got["r4"].review_comment_message == "ok"
    f = {r.review_id: r for r in M.facts_reviews(C.silver_reviews(df)).collect()}
    assert f["r1"].response_time_days == 2 and f["r1"].review_sentiment == "Positive" and f["r4"].response_time_days is None


def test_products_impute_and_clamp(spark):
    rows = [("p1", "Cama_Mesa ", 10.0, 100.0, 1.0, 2.0, 0.0, 10.0, 250.0), ("p2", "cama_mesa", None, None, None, None, 20.0, None, 30.0),
            ("p3", None, None, None, None, 60000.0, 0.5, 10.0, 10.0), ("p4", "categoria_sem_traducao", 5.0, 5.0, 2.0, 100.0, 10.0, 10.0, 10.0),
            ("p4", "categoria_sem_traducao", 5.0, 5.0, 2.0, 100.0, 10.0, 10.0, 10.0)]
    cols = "product_id string, product_category_name string, product_name_lenght double, product_description_lenght double, product_photos_qty double, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double"
    got = {r.product_id: r for r in C.silver_products(spark.createDataFrame(rows, cols)).collect()}
    assert len(got) == 4
    assert got["p1"].product_category_name == "cama mesa" and float(got["p1"].product_weight_g) == 10.0
    assert float(got["p1"].product_length_cm) == 1.0 and float(got["p1"].product_width_cm) == 200.0 and got["p1"].has_outlier_dimensions
    assert float(got["p2"].product_weight_g) == 10.0
    assert got["p2"].product_name_length == 10 and got["p2"].product_photos_qty == 0
    assert got["p3"].product_category_name == "uncategorized" and float(got["p3"].product_weight_g) == 50000.0 and got["p3"].is_uncategorized
    assert got["p4"].product_category_name == "categoria_sem_traducao"


def test_logistics_hours_cross_boundaries(spark):
    rows = [("a", "c", "delivered", "2017-01-01 23:10:00", "2017-01-02 01:05:00", "2017-01-02 10:00:00", "2017-01-05 10:00:00", "2017-01-05 00:00:00")]
    o = C.silver_orders(spark.createDataFrame(rows, ORDERS))
    r = M.facts_logistics(o).first()
    assert r.approval_time_hours == 2 and r.total_delivery_days == 4 and r.delivery_status == "Delayed" and r.delivery_vs_estimate_days == 0


def test_exact_quantile_matches_percentile(spark):
    import random

    from pyspark.sql import functions as F

    from quarry.operators.stats import exact_quantile

    rnd = random.Random(1)
    vals = [round(rnd.gauss(100, 40), 2) for _ in range(3000)] + [50.0] * 400 + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for p in (0.5, 0.25, 0.9, 0.0, 1.0):
        want = df.agg(F.percentile("x", F.lit(p))).first()[0]
        assert abs(exact_quantile(df, "x", p, accuracy=100) - want) < 1e-9
    assert exact_quantile(df.filter("x is null"), "x", 0.5) is None


def test_check_suites_find_raw_faults_and_pass_clean_tables(spark, data_dir):
    import os

    from quarry.plans.commerce import jobs

    root = os.path.join(data_dir, "sf0.01")
    raw = {(r.table_name, r.column_name, r.check_name): r for r in jobs.raw_key_checks(spark, root).collect()}
    assert raw[("shop_orders", "order_id", "unique")].status == "error"
    assert raw[("payments", "order_id,payment_sequential", "unique_combination")].failures > 0
    values = {(r.table_name, r.check_name): r.status for r in jobs.raw_value_checks(spark, root).collect()}
    assert values[("reviews", "between")] == "error" and values[("shop_orders", "accepted_values")] == "error"
    clean = jobs.quality_suite(spark, root).collect()
    assert [r for r in clean if r.status == "error"] == []
    assert any(r.status == "pass" for r in clean)


def test_seller_views_count_every_valid_seller(spark):
    sellers = spark.createDataFrame(
        [(" s1 ", 2000, "São Paulo", "sp"), ("s1", 1500, "Rio", "RJ"), ("s1", None, "Rio", "AC"), ("s2", 1500, "Rio", " RJ "), ("s3", 3000, " ", "SP"), ("s4", 4000, "x", "XX"), ("s5", 5000, "y", "SP")],
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    )
    dim = M.dim_seller(C.silver_sellers(sellers, one_per_zip=False))
    assert {(r.seller_id, r.seller_state) for r in dim.collect()} == {("s1", "RJ"), ("s2", "RJ"), ("s5", "SP")}
    orders = spark.createDataFrame([("a", "c1", "DELIVERED", 1), ("b", "c1", "DELIVERED", -1), ("c", "c2", "SHIPPED", 0)], "order_id string, customer_id string, order_status string, early int").selectExpr(
        "order_id", "customer_id", "order_status", "timestamp'2024-01-01' AS order_purchase_timestamp", "timestamp'2024-01-01' AS order_approved_at",
        "timestamp'2024-01-02' AS order_delivered_carrier_date", "timestamp'2024-01-05' AS order_delivered_customer_date", "date_add(date'2024-01-05', early)::timestamp AS order_estimated_delivery_date")
    items = spark.createDataFrame([("a", "p1", "s1"), ("a", "p1", "s1"), ("a", "p2", "s2"), ("b", "p1", "s1"), ("c", "p1", "s1"), ("c", "p1", "s4")], "order_id string, product_id string, seller_id string").selectExpr("*", "10.00BD AS price", "1.00BD AS freight_value")
    payments = spark.createDataFrame([("a", 30.0), ("b", 10.5)], "order_id string, payment_value double").selectExpr("order_id", "payment_value::decimal(10,2)")
    reviews = spark.createDataFrame([("a", 5), ("b", 2)], "order_id string, review_score int")
    sales, logistics = M.facts_sales(orders, items, payments), M.facts_logistics(orders)
    found = {r.seller_state: tuple(r)[1:] for r in M.seller_geography(dim, sales, logistics).collect()}
    assert found == {"RJ": (2, 70.5, 100 * 2 / 3), "SP": (1, 0.0, 0.0)}
    view = {r.seller_id: r for r in M.vm_seller_performance(dim, sales, reviews, logistics, items).collect()}
    assert (view["s1"].total_orders, view["s1"].total_units_sold, view["s1"].avg_review_score, view["s1"].on_time_delivery_pct) == (3, 4, 4.0, 50.0)
    assert (view["s5"].total_orders, view["s5"].total_revenue, view["s5"].avg_review_score) == (0, 0.0, 0.0)


def test_median_of_mostly_equal_values(spark):
    from quarry.operators.stats import exact_quantile

    df = spark.createDataFrame([(float(v),) for v in [7] * 500 + list(range(8, 508))], "x double")
    assert exact_quantile(df, "x", 0.5, accuracy=100) == 7.5
    assert exact_quantile(df, "x", 0.25, accuracy=100) == 7.0


def test_reviews_by_delay_count_each_order_once(spark):
    from quarry.plans.commerce.behaviour import delay_review_scores

    late = spark.createDataFrame([("a", -2), ("b", -2), ("c", 3)], "order_id string, delivery_vs_estimate_days int")
    reviews = spark.createDataFrame([("a", 1), ("a", 4), ("x", 5)], "order_id string, review_score int")
    r = {x.days_late: tuple(x)[1:] for x in delay_review_scores(late, reviews).collect()}
    assert r == {2: (2, 2, 2.5, 50.0, 50.0), -3: (1, 0, None, None, None)}


def test_retention_follows_persons_over_customer_ids(spark):
    from pyspark.sql import functions as F

    from quarry.plans.commerce.behaviour import customer_retention

    rows = [("c1", "DELIVERED", "2020-01-31"), ("c2", "SHIPPED", "2020-02-01"), ("c2", "SHIPPED", "2020-02-09"), ("c3", "DELIVERED", "2020-01-05"), ("c3", "CANCELED", "2020-03-05"), ("c4", "DELIVERED", "2021-02-01"), ("no", "DELIVERED", "2020-01-01")]
    orders = spark.createDataFrame(rows, "customer_id string, order_status string, t string").withColumn("order_purchase_timestamp", F.to_timestamp_ntz("t"))
    persons = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", "r")], "customer_id string, customer_unique_id string")
    got = {(str(r.cohort_month), r.months_since): tuple(r)[2:] for r in customer_retention(orders, persons).collect()}
    assert got == {("2020-01-01", 0): (2, 2, 2, 1.0), ("2020-01-01", 1): (2, 1, 2, 0.5), ("2021-02-01", 0): (1, 1, 1, 1.0)}
