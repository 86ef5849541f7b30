"""Marketplace star schema: dimensions, facts, wide views and one-row KPIs.

Facts aggregate order lines before joining (one row per order, product and seller), and the
views reduce reviews to one row per order before joining them to sales rows, so repeated reviews
weight a row without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.dates import date_key, day_diff, hour_diff
from ...functions.keys import md5_key
from ...functions.numbers import pct
from ...operators.audit import RunContext
from ...operators.stats import exact_quantile
from ...operators.windows import pct_change
from .clean import kept_orders


def z(c: str, t: str = "double"):
    """Column ``c`` with NULL read as 0 (measures of rows with nothing to measure)."""
    return F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)


def _stamp(df: DataFrame, ctx: RunContext, *names: str) -> DataFrame:
    return df.withColumns({n: ctx.as_of_ts for n in names})


def dim_customer(clean_customers: DataFrame, clean_orders: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Customers with kept orders: first and last purchase, order count, tenure and activity status."""
    o = kept_orders(clean_orders).groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    active_from = F.add_months(ctx.as_of_date, -12).cast("timestamp_ntz")
    c = clean_customers.join(o, "customer_id")
    out = c.select(
        md5_key(F.col("customer_id")).alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "first_order_date",
        "last_order_date",
        "total_orders",
        day_diff(F.col("last_order_date"), F.col("first_order_date")).alias("customer_tenure_days"),
        F.when(F.col("last_order_date") >= active_from, "Active").otherwise("Inactive").alias("customer_status"),
    )
    return _stamp(out, ctx, "created_at", "updated_at")


def dim_product(clean_products: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean products with a key; volume recomputed from the two-place sides."""
    out = clean_products.select(
        md5_key(F.col("product_id")).alias("product_key"),
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("decimal(31,6)").alias("product_volume_cm3"),
    )
    return _stamp(out, ctx, "created_at", "updated_at")


def dim_seller(clean_sellers: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean sellers with a key and location."""
    out = clean_sellers.select(
        md5_key(F.col("seller_id")).alias("seller_key"), "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )
    return _stamp(out, ctx, "created_at", "updated_at")


def dim_geolocation(clean_geolocation: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Distinct (ZIP, city, state) places with a key."""
    g = clean_geolocation.select("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state").distinct()
    out = g.select(
        md5_key(F.col("geolocation_zip_code_prefix"), F.col("geolocation_city"), F.col("geolocation_state")).alias("geolocation_key"),
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    return _stamp(out, ctx, "created_at")


def order_payments(clean_payments: DataFrame) -> DataFrame:
    """Summed clean payment value per order."""
    return clean_payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_payment"))


def facts_sales(clean_orders: DataFrame, clean_items: DataFrame, clean_payments: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Sales at (order, product, seller) grain with the whole order's payment on each row."""
    lines = clean_items.groupBy("order_id", "product_id", "seller_id").agg(
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.count(F.lit(1)).alias("item_count"),
    )
    o = kept_orders(clean_orders).select("order_id", "customer_id", "order_purchase_timestamp", "order_status")
    s = lines.join(o, "order_id").join(order_payments(clean_payments), "order_id", "left")
    out = s.select(
        md5_key(F.col("order_id"), F.col("product_id"), F.col("seller_id")).alias("sales_key"),
        "order_id",
        md5_key(F.col("customer_id")).alias("customer_key"),
        md5_key(F.col("seller_id")).alias("seller_key"),
        md5_key(F.col("product_id")).alias("product_key"),
        date_key(F.col("order_purchase_timestamp")).cast("int").alias("order_date_key"),
        "order_purchase_timestamp",
        "order_status",
        "total_price",
        "total_freight",
        F.coalesce(F.col("order_payment"), F.lit(0)).cast("decimal(20,2)").alias("total_payment_value"),
        (F.col("total_price") - F.col("total_freight")).alias("contribution_margin"),
        "item_count",
    )
    return _stamp(out, ctx, "created_at")


def facts_logistics(clean_orders: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Delivered orders: approval hours, four day spans and on-time status."""
    o = clean_orders.filter(F.col("order_status") == "DELIVERED")
    p, a, c, d, e = (
        F.col("order_purchase_timestamp"),
        F.col("order_approved_at"),
        F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date"),
    )
    out = o.select(
        md5_key(F.col("order_id")).alias("logistics_key"),
        "order_id",
        md5_key(F.col("customer_id")).alias("customer_key"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        hour_diff(a, p).cast("bigint").alias("approval_time_hours"),
        day_diff(c, a).alias("carrier_processing_days"),
        day_diff(d, c).alias("delivery_days"),
        day_diff(d, p).alias("total_delivery_days"),
        day_diff(e, d).alias("delivery_vs_estimate_days"),
        F.when(d <= e, "On Time").otherwise("Delayed").alias("delivery_status"),
    )
    return _stamp(out, ctx, "created_at")


def facts_payments(clean_payments: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per clean payment part with its key and amount per instalment."""
    n = F.col("payment_installments")
    v = F.col("payment_value").cast("double")
    out = clean_payments.select(
        md5_key(F.col("order_id"), F.col("payment_sequential")).alias("payment_key"),
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        F.when(n > 0, v / n).otherwise(v).alias("installment_amount"),
    )
    return _stamp(out, ctx, "created_at")


def review_sentiment(score):
    return F.when(score >= 4, "Positive").when(score == 3, "Neutral").otherwise("Negative")


def facts_reviews(clean_reviews: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean reviews with key, response days (NULL without an answer) and sentiment."""
    out = clean_reviews.select(
        md5_key(F.col("review_id")).alias("review_key"),
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        day_diff(F.col("review_answer_timestamp"), F.col("review_creation_date")).alias("response_time_days"),
        review_sentiment(F.col("review_score")).alias("review_sentiment"),
    )
    return _stamp(out, ctx, "created_at")


def reviews_per_order(fact_reviews: DataFrame) -> DataFrame:
    """Per order: number of reviews and the sum of their scores."""
    return fact_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("review_score").alias("sum_score")
    )


def vm_sales_orders_fact(
    sales: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    logistics: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Wide sales view: each sales row with customer, seller, product, logistics and review columns.

    A missing review scores 0 and an order with several reviews repeats its rows, as defined.
    """
    s = sales.join(customers.select("customer_key", "customer_id", "customer_city", "customer_state", "customer_status"), "customer_key", "left")
    s = s.join(sellers.select("seller_key", "seller_id", "seller_city", "seller_state"), "seller_key", "left")
    s = s.join(products.select("product_key", "product_id", "product_category_name", "product_weight_g", "product_volume_cm3"), "product_key", "left")
    s = s.join(logistics.select("order_id", "total_delivery_days", "delivery_vs_estimate_days", "delivery_status"), "order_id", "left")
    s = s.join(reviews.select("order_id", "review_id", "review_score", "review_sentiment"), "order_id", "left")
    return s.withColumn("review_score", F.coalesce(F.col("review_score"), F.lit(0)))


def vm_delivery_performance(logistics: DataFrame) -> DataFrame:
    """Each delivered order's timing with renamed columns; the distance column is the constant 0."""
    return logistics.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchase_timestamp"),
        F.col("order_delivered_customer_date").alias("delivery_timestamp"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
        F.col("total_delivery_days").alias("actual_delivery_time"),
        F.col("delivery_vs_estimate_days").alias("estimated_vs_actual_difference"),
        "delivery_status",
        F.lit(0).alias("distance_customer_seller"),
    )


def vm_review_score_analysis(fact_reviews: DataFrame) -> DataFrame:
    """Each clean review with the global counts of low (<= 2) and high (>= 4) scores on every row."""
    totals = fact_reviews.agg(
        F.count_if(F.col("review_score") <= 2).alias("n_negative_reviews"),
        F.count_if(F.col("review_score") >= 4).alias("n_positive_reviews"),
    )
    r = fact_reviews.select(
        "order_id", "review_score", "review_creation_date", "review_sentiment", F.col("response_time_days").alias("time_to_review")
    )
    return r.crossJoin(F.broadcast(totals))


def vm_product_performance(products: DataFrame, sales: DataFrame, fact_reviews: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Per product: sales, units, mean unit price, item-weighted review mean and margin; 0 when unsold."""
    s = sales.groupBy("product_key").agg(
        F.sum(F.col("total_payment_value").cast("double")).alias("total_sales"),
        F.sum("item_count").alias("total_units_sold"),
        F.avg(F.col("total_price") / F.col("item_count")).alias("avg_selling_price"),
        F.sum("contribution_margin").alias("contribution_margin_per_product"),
    )
    lines = clean_items.select("order_id", "product_id").join(reviews_per_order(fact_reviews), "order_id")
    r = lines.groupBy("product_id").agg((F.sum("sum_score") / F.sum("n_reviews")).alias("avg_review_score"))
    p = products.select("product_key", "product_id", F.col("product_category_name").alias("product_name"))
    j = p.join(s, "product_key", "left").join(r, "product_id", "left")
    return j.select(
        "product_key", "product_id", "product_name",
        z("total_sales"), z("total_units_sold", "bigint"), z("avg_selling_price"), z("avg_review_score"),
        z("contribution_margin_per_product"),
    )


def vm_seller_performance(sellers: DataFrame, sales: DataFrame, fact_reviews: DataFrame, logistics: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Per seller: place, orders, revenue, units, mean freight, order-line-weighted review mean, delivery
    days and on-time percent; 0 where there is nothing to measure."""
    s = sales.join(logistics.select("order_id", "total_delivery_days", "delivery_status"), "order_id", "left")
    s = s.groupBy("seller_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("total_payment_value").cast("double")).alias("total_revenue"),
        F.sum("item_count").alias("total_units_sold"),
        F.avg("total_freight").alias("avg_freight"),
        F.avg("total_delivery_days").alias("avg_delivery_days"),
        pct(F.count_if(F.col("delivery_status") == "On Time"), F.count("delivery_status")).alias("on_time_delivery_pct"),
    )
    lines = clean_items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_lines")).join(reviews_per_order(fact_reviews), "order_id")
    r = lines.groupBy("seller_id").agg((F.sum(F.col("_lines") * F.col("sum_score")) / F.sum(F.col("_lines") * F.col("n_reviews"))).alias("avg_review_score"))
    j = sellers.select("seller_key", "seller_id", "seller_city", "seller_state").join(s, "seller_key", "left").join(r, "seller_id", "left")
    return j.select(
        "seller_key", "seller_id", "seller_city", "seller_state",
        z("total_orders", "bigint"), z("total_revenue"), z("total_units_sold", "bigint"), z("avg_freight"), z("avg_review_score"),
        z("avg_delivery_days"), z("on_time_delivery_pct"),
    )


def seller_geography(sellers: DataFrame, sales: DataFrame, logistics: DataFrame) -> DataFrame:
    """Per seller state: sellers (with or without sales), revenue of their sales rows, and the on-time
    percentage of those rows whose order was delivered; 0 without any."""
    s = sales.join(logistics.select("order_id", "delivery_status"), "order_id", "left").groupBy("seller_key").agg(
        F.sum("total_payment_value").alias("revenue"),
        F.count_if(F.col("delivery_status") == "On Time").alias("on_time"),
        F.count("delivery_status").alias("delivered"),
    )
    g = sellers.select("seller_key", "seller_state").join(s, "seller_key", "left").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.try_divide(100.0 * F.sum("on_time"), F.sum("delivered")).alias("on_time_percentage"),
    )
    return g.select("seller_state", "sellers", z("revenue"), z("on_time_percentage"))


def vw_customer_360(dim: DataFrame, sales: DataFrame, fact_reviews: DataFrame, logistics: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, items, lifetime margin, delivery and review means, loyalty segment."""
    s = sales.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg(F.col("total_payment_value").cast("double")).alias("avg_order_value"),
        F.sum(F.col("total_payment_value").cast("double")).alias("total_revenue"),
        F.sum("item_count").alias("total_items_ordered"),
        F.sum("contribution_margin").alias("customer_lifetime_value"),
    )
    d = logistics.groupBy("customer_key").agg(F.avg("total_delivery_days").alias("avg_delivery_time"))
    rv = reviews_per_order(fact_reviews)
    r = (
        clean_orders.select("order_id", md5_key(F.col("customer_id")).alias("customer_key"))
        .join(rv, "order_id")
        .groupBy("customer_key")
        .agg((F.sum("sum_score") / F.sum("n_reviews")).alias("avg_review_score"))
    )
    j = dim.drop("total_orders").join(s, "customer_key", "left").join(d, "customer_key", "left").join(r, "customer_key", "left")
    n = F.coalesce(F.col("total_orders"), F.lit(0))
    return j.select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "first_order_date", "last_order_date", "customer_status", "customer_tenure_days",
        n.cast("bigint").alias("total_orders"), z("avg_order_value"), z("total_revenue"),
        z("total_items_ordered", "bigint"), z("customer_lifetime_value"), z("avg_delivery_time"), z("avg_review_score"),
        F.when(n >= 5, "Loyal").when(n >= 2, "Repeat").otherwise("One-Time").alias("customer_segment"),
    )


def vw_category_translation(sales: DataFrame, products: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per product category: revenue, units, mean rating and margin over sales rows, by revenue.

    Sales rows repeat once per review of their order; the repeat is applied as a weight.
    """
    s = sales.join(products.select("product_key", "product_category_name"), "product_key").join(
        reviews_per_order(fact_reviews), "order_id", "left"
    )
    wgt = F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1))
    g = s.groupBy("product_category_name").agg(
        F.sum(F.col("total_payment_value").cast("double") * wgt).alias("total_revenue"),
        F.sum(F.col("item_count") * wgt).cast("bigint").alias("total_units"),
        F.try_divide(F.sum("sum_score").cast("double"), F.sum("n_reviews")).alias("avg_rating"),
        F.sum(F.col("contribution_margin") * wgt).alias("category_profitability"),
    )
    return g.orderBy(F.col("total_revenue").desc(), F.col("product_category_name").asc())


def kpi_customer_metrics(c360: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One-row customer KPI over the customer 360 view.

    The median lifetime value is exact (interpolated) and computed with ``exact_quantile``, whose
    memory does not grow with the number of customers.
    """
    active_from = F.add_months(ctx.as_of_date, -12).cast("timestamp_ntz")
    n = F.count_distinct("customer_id")
    clv = F.col("customer_lifetime_value")
    out = c360.agg(
        F.lit("Customer Metrics").alias("kpi_category"),
        n.alias("total_customers"),
        F.count_if(F.col("last_order_date") >= active_from).alias("active_customers_12m"),
        pct(F.count_if(F.col("last_order_date") >= active_from), n).alias("active_customers_percentage"),
        F.round(F.avg(clv), 2).alias("avg_customer_lifetime_value"),
        F.round(F.sum(clv), 2).alias("total_customer_lifetime_value"),
        pct(F.count_if(F.col("total_orders") > 1), n).alias("repeat_purchase_rate"),
        pct(F.count_if(F.col("customer_status") == "Inactive"), n).alias("customer_churn_rate"),
        F.round(F.avg("total_orders"), 2).alias("avg_orders_per_customer"),
        F.round(F.avg("avg_order_value"), 2).alias("avg_order_value"),
        F.round(F.avg("customer_tenure_days"), 0).alias("avg_customer_tenure_days"),
        F.count_if(F.col("customer_segment") == "Loyal").alias("loyal_customers"),
        F.count_if(F.col("customer_segment") == "Repeat").alias("repeat_customers"),
        F.count_if(F.col("customer_segment") == "One-Time").alias("one_time_customers"),
        F.round(F.avg("avg_delivery_time"), 1).alias("avg_delivery_time_days"),
        F.round(F.avg("avg_review_score"), 2).alias("avg_customer_review_score"),
        ctx.as_of_ts.alias("calculated_at"),
    )
    median = exact_quantile(c360, "customer_lifetime_value", 0.5)
    cols = [c for c in out.columns]
    pos = cols.index("total_customer_lifetime_value") + 1
    med = F.round(F.lit(median).cast("double"), 2).alias("median_customer_lifetime_value")
    return out.select(*cols[:pos], med, *cols[pos:])


def kpi_logistics_metrics(delivery: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One-row logistics KPI over delivered orders with a delivery time."""
    d = delivery.filter(F.col("actual_delivery_time").isNotNull())
    n = F.count_distinct("order_id")
    delayed = F.col("delivery_status") == "Delayed"
    gap = F.abs(F.col("estimated_vs_actual_difference"))
    return d.agg(
        F.lit("Delivery & Logistics Metrics").alias("kpi_category"),
        n.alias("total_deliveries"),
        F.round(F.avg("actual_delivery_time"), 1).alias("avg_delivery_time_days"),
        F.round(F.percentile(F.col("actual_delivery_time"), F.lit(0.5)), 1).alias("median_delivery_time_days"),
        pct(F.count_distinct(F.when(F.col("delivery_status") == "On Time", F.col("order_id"))), n).alias("on_time_delivery_percentage"),
        pct(F.count_distinct(F.when(delayed, F.col("order_id"))), n).alias("delayed_delivery_percentage"),
        pct(F.count_distinct(F.when(F.col("delivery_status").isin("Delayed", "Overdue"), F.col("order_id"))), n).alias("total_delayed_rate"),
        F.round(F.avg(F.when(delayed, gap)), 1).alias("avg_delay_days"),
        F.max(F.when(delayed, gap)).cast("int").alias("max_delay_days"),
        ctx.as_of_ts.alias("calculated_at"),
    )


def kpi_product_performance(pp: DataFrame, ctx: RunContext = RunContext(), k: int = 10) -> DataFrame:
    """One-row product KPI: counts, the top-ten categories string, top product and best category."""
    top = pp.filter(F.col("total_sales") > 0).orderBy(F.col("total_sales").desc(), F.col("product_id").asc()).limit(k)
    top = top.agg(F.array_sort(F.collect_list(F.struct(-F.col("total_sales"), F.col("product_id"), F.col("product_name")))).alias("_t")).select(
        F.array_join(F.transform("_t", lambda x: x["product_name"]), ", ").alias("top_10_product_categories"),
        F.get(F.col("_t"), 0)["product_name"].alias("top_1_product_name"),
        (-F.get(F.col("_t"), 0)["col1"]).alias("top_1_product_revenue"),
    )
    cat = (
        pp.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("total_sales").alias("_rev"))
        .orderBy(F.col("_rev").desc(), F.col("product_name").asc())
        .limit(1)
        .select(F.col("product_name").alias("best_performing_category"), F.col("_rev").alias("best_category_revenue"))
    )
    base = pp.agg(
        F.lit("Product Metrics").alias("kpi_category"),
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("product_name").alias("total_categories"),
        F.round(F.avg("avg_review_score"), 2).alias("avg_product_rating"),
        F.count_if(F.col("avg_review_score") == 5).alias("five_star_products"),
        F.count_if(F.col("avg_review_score") < 3).alias("low_rated_products"),
        F.round(F.avg("avg_selling_price"), 2).alias("avg_selling_price"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.count_if(F.col("total_sales") == 0).alias("products_without_sales"),
    )
    j = base.crossJoin(top).join(cat, how="left")
    return j.select(
        "kpi_category", "total_products", "total_categories", "top_10_product_categories", "top_1_product_name",
        "top_1_product_revenue", "best_performing_category", "best_category_revenue", "avg_product_rating",
        "five_star_products", "low_rated_products", "avg_selling_price", "total_units_sold", "products_without_sales",
        ctx.as_of_ts.alias("calculated_at"),
    )


def kpi_seller_metrics(sp: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One-row seller KPI: all, active, top-rated and punctual sellers, revenue and the top seller's share."""
    return sp.agg(
        F.lit("Seller Metrics").alias("kpi_category"),
        F.count(F.lit(1)).alias("total_sellers"),
        F.count_if(F.col("total_orders") > 0).alias("active_sellers"),
        F.count_if(F.col("avg_review_score") >= 4.5).alias("top_rated_sellers"),
        F.count_if(F.col("on_time_delivery_pct") > 90).alias("punctual_sellers"),
        F.round(F.sum("total_revenue"), 2).alias("total_seller_revenue"),
        F.round(F.avg("total_revenue"), 2).alias("avg_revenue_per_seller"),
        pct(F.max("total_revenue"), F.sum("total_revenue")).alias("top_seller_revenue_share"),
        F.round(F.avg("avg_review_score"), 2).alias("avg_seller_rating"),
        F.round(F.avg("avg_delivery_days"), 1).alias("avg_seller_delivery_days"),
        F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time_delivery_pct"),
        F.round(F.avg("avg_freight"), 2).alias("avg_freight_per_seller"),
        F.sum("total_orders").alias("total_seller_orders"),
        F.round(F.avg("total_orders"), 2).alias("avg_orders_per_seller"),
        F.sum("total_units_sold").alias("total_units_sold"),
        ctx.as_of_ts.alias("calculated_at"),
    )


def kpi_review_metrics(ra: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One-row review KPI. Per-star and sentiment figures count distinct orders, computed from one
    row per order so no distinct-count expansion is needed."""
    s = F.col("review_score")
    per_order = ra.groupBy("order_id").agg(
        *[F.max(F.when(s == k, 1).otherwise(0)).alias(f"_s{k}") for k in range(1, 6)],
        *[F.max(F.when(F.col("review_sentiment") == v, 1).otherwise(0)).alias(f"_{v}") for v in ("Positive", "Neutral", "Negative")],
    )
    o = per_order.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *[F.sum(f"_s{k}").alias(f"_n{k}") for k in range(1, 6)],
        *[F.sum(f"_{v}").alias(f"_c{v}") for v in ("Positive", "Neutral", "Negative")],
    )
    r = ra.agg(
        F.round(F.avg(s), 2).alias("avg_review_score"),
        F.max("n_negative_reviews").alias("total_negative_reviews"),
        F.max("n_positive_reviews").alias("total_positive_reviews"),
        F.round(F.avg("time_to_review"), 1).alias("avg_review_response_time_days"),
    )
    j = o.crossJoin(r)
    n = F.col("total_reviews")
    names = {5: "five", 4: "four", 3: "three", 2: "two", 1: "one"}
    return j.select(
        F.lit("Review & Experience Metrics").alias("kpi_category"),
        "total_reviews",
        "avg_review_score",
        *[pct(F.col(f"_n{k}"), n).alias(f"{names[k]}_star_percentage") for k in (5, 4, 3, 2, 1)],
        F.coalesce(F.col("total_negative_reviews"), F.lit(0)).alias("total_negative_reviews"),
        F.coalesce(F.col("total_positive_reviews"), F.lit(0)).alias("total_positive_reviews"),
        pct(F.col("total_positive_reviews"), n).alias("positive_review_rate"),
        pct(F.col("total_negative_reviews"), n).alias("negative_review_rate"),
        "avg_review_response_time_days",
        F.coalesce(F.col("_cPositive"), F.lit(0)).cast("bigint").alias("positive_sentiment_count"),
        F.coalesce(F.col("_cNeutral"), F.lit(0)).cast("bigint").alias("neutral_sentiment_count"),
        F.coalesce(F.col("_cNegative"), F.lit(0)).cast("bigint").alias("negative_sentiment_count"),
        ctx.as_of_ts.alias("calculated_at"),
    )


def kpi_sales_metrics(
    wide: DataFrame, clean_orders: DataFrame, ctx: RunContext = RunContext(), growth_as_of: str | None = None
) -> DataFrame:
    """One-row sales KPI over the wide sales view: revenue, orders, growth, shares and cancel rate.

    Revenue sums the order payment on every wide row, as the view defines it. The cancel rate is
    taken from all clean orders, before cancelled ones are left out of sales. ``growth_as_of``
    names the day whose month and year are compared (default: as_of).
    """
    t = F.col("order_purchase_timestamp")
    pay = F.col("total_payment_value").cast("double")
    today = F.to_date(F.lit(growth_as_of)) if growth_as_of else ctx.as_of_date
    cm = F.trunc(today, "month")
    pm = F.add_months(cm, -1)
    cy = F.trunc(today, "year")
    py = F.add_months(cy, -12)
    d = F.to_date(t)

    def in_range(lo, hi):
        return (d >= lo) & (d < hi)

    w = wide.agg(
        F.sum(pay).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.avg(pay).alias("_avg"),
        F.sum(F.when(in_range(cm, F.add_months(cm, 1)), pay)).alias("_cm"),
        F.sum(F.when(in_range(pm, cm), pay)).alias("_pm"),
        F.sum(F.when(in_range(cy, F.add_months(cy, 12)), pay)).alias("_cy"),
        F.sum(F.when(in_range(py, cy), pay)).alias("_py"),
        F.sum("contribution_margin").alias("_margin"),
        F.sum("total_price").alias("_price"),
        F.sum("total_freight").alias("_freight"),
        F.sum("item_count").alias("total_items_sold"),
    )
    c = clean_orders.agg(
        pct(F.count_if(F.upper("order_status").isin("CANCELED", "CANCELLED")), F.count(F.lit(1))).alias("cancellation_rate")
    )
    return w.crossJoin(c).select(
        F.lit("Sales Metrics").alias("kpi_category"),
        F.round("total_revenue", 2).alias("total_revenue"),
        "total_orders",
        F.round("_avg", 2).alias("avg_order_value"),
        F.round(F.coalesce("_cm", F.lit(0.0)), 2).alias("current_month_revenue"),
        F.round(F.coalesce("_pm", F.lit(0.0)), 2).alias("previous_month_revenue"),
        pct_change(F.col("_cm"), F.col("_pm")).alias("month_over_month_growth"),
        F.round(F.coalesce("_cy", F.lit(0.0)), 2).alias("current_year_revenue"),
        F.round(F.coalesce("_py", F.lit(0.0)), 2).alias("previous_year_revenue"),
        pct_change(F.col("_cy"), F.col("_py")).alias("year_over_year_growth"),
        pct(F.col("_margin"), F.col("_price")).alias("contribution_margin_pct"),
        pct(F.col("_freight"), F.col("_price")).alias("freight_share_pct"),
        "cancellation_rate",
        "total_items_sold",
        ctx.as_of_ts.alias("calculated_at"),
    )


def revenue_growth(clean_orders: DataFrame, clean_payments: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Revenue of the month and year holding ``as_of`` against the previous month and year."""
    o = kept_orders(clean_orders).select("order_id", F.to_date("order_purchase_timestamp").alias("d"))
    o = o.join(order_payments(clean_payments), "order_id")
    today = F.to_date(F.lit(as_of))
    cm = F.trunc(today, "month")
    pm = F.add_months(cm, -1)
    cy = F.trunc(today, "year")
    py = F.add_months(cy, -12)
    d = F.col("d")
    v = F.col("order_payment").cast("double")

    def within(lo, hi):
        return (d >= lo) & (d < hi)

    g = o.agg(
        F.sum(F.when(within(cm, F.add_months(cm, 1)), v).otherwise(0.0)).alias("current_month_revenue"),
        F.sum(F.when(within(pm, cm), v).otherwise(0.0)).alias("previous_month_revenue"),
        F.sum(F.when(within(cy, F.add_months(cy, 12)), v).otherwise(0.0)).alias("current_year_revenue"),
        F.sum(F.when(within(py, cy), v).otherwise(0.0)).alias("previous_year_revenue"),
        F.count_distinct(F.when(within(cm, F.add_months(cm, 1)), F.col("order_id"))).alias("current_month_orders"),
        F.count_distinct(F.when(within(pm, cm), F.col("order_id"))).alias("previous_month_orders"),
    )
    return g.select(
        "current_month_revenue",
        "previous_month_revenue",
        pct_change(F.col("current_month_revenue"), F.col("previous_month_revenue")).alias("month_growth_pct"),
        "current_year_revenue",
        "previous_year_revenue",
        pct_change(F.col("current_year_revenue"), F.col("previous_year_revenue")).alias("year_growth_pct"),
        "current_month_orders",
        "previous_month_orders",
    )


def _revenue_growth_sql() -> str:
    from .clean import SILVER_ORDERS_SQL, SILVER_PAYMENTS_SQL

    return f"""
WITH o AS ({SILVER_ORDERS_SQL}), pay AS ({SILVER_PAYMENTS_SQL}),
r AS (
  SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS d, CAST(sum(pay.payment_value) AS DOUBLE) AS v
  FROM o JOIN pay ON o.order_id = pay.order_id
  WHERE upper(o.order_status) NOT IN ('CANCELED', 'CANCELLED', 'UNAVAILABLE')
  GROUP BY o.order_id, CAST(o.order_purchase_timestamp AS DATE)
), g AS (
  SELECT
    coalesce(sum(v) FILTER (WHERE d >= DATE '2024-12-01' AND d < DATE '2025-01-01'), 0) AS current_month_revenue,
    coalesce(sum(v) FILTER (WHERE d >= DATE '2024-11-01' AND d < DATE '2024-12-01'), 0) AS previous_month_revenue,
    coalesce(sum(v) FILTER (WHERE d >= DATE '2024-01-01' AND d < DATE '2025-01-01'), 0) AS current_year_revenue,
    coalesce(sum(v) FILTER (WHERE d >= DATE '2023-01-01' AND d < DATE '2024-01-01'), 0) AS previous_year_revenue,
    count(DISTINCT order_id) FILTER (WHERE d >= DATE '2024-12-01' AND d < DATE '2025-01-01') AS current_month_orders,
    count(DISTINCT order_id) FILTER (WHERE d >= DATE '2024-11-01' AND d < DATE '2024-12-01') AS previous_month_orders
  FROM r
)
SELECT current_month_revenue, previous_month_revenue,
  round(100.0 * (current_month_revenue - previous_month_revenue) / nullif(previous_month_revenue, 0), 2) AS month_growth_pct,
  current_year_revenue, previous_year_revenue,
  round(100.0 * (current_year_revenue - previous_year_revenue) / nullif(previous_year_revenue, 0), 2) AS year_growth_pct,
  current_month_orders, previous_month_orders
FROM g
"""


# Reference SQL (DuckDB dialect) of the revenue growth query over the raw tables.
REVENUE_GROWTH_SQL = _revenue_growth_sql()


def delivery_by_state(logistics: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean and worst delivery days, on-time share and mean
    margin against the estimate. Logistics rows are keyed by customer, so the join is one-to-one
    per order and the aggregate is partial before the shuffle on state."""
    c = customers.select(md5_key(F.col("customer_id")).alias("customer_key"), "customer_state")
    j = logistics.join(c, "customer_key")
    return j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.round(F.avg("total_delivery_days"), 2).alias("avg_delivery_days"),
        F.max("total_delivery_days").alias("max_delivery_days"),
        pct(F.count_if(F.col("delivery_status") == "On Time"), F.count(F.lit(1))).alias("on_time_pct"),
        F.round(F.avg("delivery_vs_estimate_days"), 2).alias("avg_days_before_estimate"),
    )


def _delivery_by_state_sql() -> str:
    from .clean import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL

    return f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT c.customer_state, count(*) AS delivered_orders,
  round(avg(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE)), 2) AS avg_delivery_days,
  CAST(max(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE)) AS INTEGER) AS max_delivery_days,
  round(100.0 * count(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date) / count(*), 2) AS on_time_pct,
  round(avg(CAST(o.order_estimated_delivery_date AS DATE) - CAST(o.order_delivered_customer_date AS DATE)), 2) AS avg_days_before_estimate
FROM o JOIN c ON o.customer_id = c.customer_id
WHERE o.order_status = 'DELIVERED'
GROUP BY c.customer_state
"""


# Reference SQL (DuckDB dialect) of the delivery performance per customer state.
DELIVERY_BY_STATE_SQL = _delivery_by_state_sql()
