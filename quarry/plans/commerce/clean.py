"""Clean (silver) marketplace tables.

Text times are parsed strictly ('2017-02-30 10:00:00' gives NULL). Where the rules compute
quartiles before other filters (payments, orders), the code takes the quartiles from the frame
of that stage and applies all drops afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.dates import day_diff, parse_ntz
from ...functions.text import blank_to_null, canonicalize, normalize_text, null_sentinels
from ...operators.audit import RunContext
from ...operators.dedup import dedup_best
from ...operators.stats import attach_scalars, clamp, impute_by_group, iqr_fences, quartiles

# Payment type spellings and the canonical code each maps to.
PAYMENT_TYPES = {
    "credit_card": ("credit_card", "credit card", "card"),
    "boleto": ("boleto", "bank_slip", "bank slip"),
    "voucher": ("voucher", "gift_card"),
    "debit_card": ("debit_card", "debit card"),
    "not_defined": ("not_defined", "undefined", "unknown"),
}

# Order statuses left out of sales and customer measures.
EXCLUDED_STATUSES = ("CANCELED", "CANCELLED", "UNAVAILABLE")

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _loaded(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.withColumn("loaded_at", ctx.as_of_ts)


def silver_customers(customers: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per customer id (smallest unique id wins) with lower-cased city and upper-cased state."""
    c = customers.filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
    c = dedup_best(
        c,
        ["customer_id"],
        [F.col("customer_unique_id").asc(), F.col("customer_city").asc_nulls_last(), F.col("customer_state").asc_nulls_last()],
    )
    out = c.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.trim(F.lower("customer_city")).alias("customer_city"),
        F.upper(F.trim("customer_state")).alias("customer_state"),
    )
    return _loaded(out, ctx)


def silver_order_items(items: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Order lines with valid keys, parsed shipping limit (M/d/yyyy H:mm), latest limit per (order, item)."""
    i = items.filter(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull()
        & F.col("shipping_limit_date").isNotNull()
        & (F.expr("try_cast(order_item_id AS INT)") >= 1)
    ).withColumn("shipping_limit_date", parse_ntz(F.col("shipping_limit_date"), "M/d/yyyy H:mm"))
    i = dedup_best(
        i,
        ["order_id", "order_item_id"],
        [F.col("shipping_limit_date").desc_nulls_last(), F.col("product_id").asc(), F.col("seller_id").asc(), F.col("price").desc_nulls_last()],
    )
    out = i.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    return _loaded(out, ctx)


def payment_candidates(payments: DataFrame) -> DataFrame:
    """Best value per (order, sequence), canonical type, value rounded to two places (before fences).

    Values stay doubles here, so that very large ones count in the quartiles."""
    p = payments.filter(F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull())
    p = dedup_best(
        p,
        ["order_id", "payment_sequential"],
        [F.col("payment_value").desc_nulls_last(), F.col("payment_installments").desc_nulls_last(), F.col("payment_type").asc_nulls_last()],
    )
    return p.select(
        "order_id",
        "payment_sequential",
        canonicalize(F.col("payment_type"), PAYMENT_TYPES).alias("payment_type"),
        "payment_installments",
        F.round("payment_value", 2).alias("payment_value"),
    )


def payment_fences(candidates: DataFrame, k: float = 1.5) -> DataFrame:
    """One row: q1, q3 and inclusive fences of candidate payment values (zeros included)."""
    v = candidates.select(F.col("payment_value").cast("double").alias("v"))
    return iqr_fences(quartiles(v, "v"), k)


def silver_payments(payments: DataFrame, k: float = 1.5) -> DataFrame:
    """Clean payments: positive instalments and value, inside the IQR fences of all candidates."""
    c = payment_candidates(payments)
    f = payment_fences(c, k).select("lower_fence", "upper_fence")
    v = F.col("payment_value")
    kept = attach_scalars(c, f).filter((F.col("payment_installments") > 0) & (v > 0) & v.between(F.col("lower_fence"), F.col("upper_fence")))
    return kept.drop("lower_fence", "upper_fence").withColumn("payment_value", v.try_cast("decimal(10,2)"))


def silver_reviews(reviews: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Valid scores and dates, latest row per review id, placeholder comments as NULL."""
    r = reviews.withColumns(
        {
            "review_creation_date": parse_ntz(F.col("review_creation_date")),
            "review_answer_timestamp": parse_ntz(F.col("review_answer_timestamp")),
        }
    ).filter(
        F.col("review_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("review_score").between(1, 5)
        & F.col("review_creation_date").isNotNull()
    )
    r = dedup_best(
        r,
        ["review_id"],
        [F.col("review_creation_date").desc(), F.col("review_answer_timestamp").desc_nulls_last(), F.col("order_id").asc()],
    )
    out = r.select(
        "review_id",
        "order_id",
        F.col("review_score").cast("int").alias("review_score"),
        null_sentinels(F.col("review_comment_title")).alias("review_comment_title"),
        null_sentinels(F.col("review_comment_message")).alias("review_comment_message"),
        "review_creation_date",
        "review_answer_timestamp",
    )
    return _loaded(out, ctx)


def order_candidates(orders: DataFrame) -> DataFrame:
    """Complete orders, latest raw purchase text per id, all five times parsed, status upper-cased."""
    def nonblank(c: str):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    o = orders.filter(nonblank("order_id") & nonblank("customer_id") & nonblank("order_status"))
    for c in ORDER_TIMES:
        o = o.filter(F.col(c).isNotNull())
    o = dedup_best(o, ["order_id"], [F.col("order_purchase_timestamp").desc(), *[F.col(c).asc() for c in ORDER_TIMES[1:]], F.col("order_status").asc()])
    o = o.withColumns({c: parse_ntz(F.col(c)) for c in ORDER_TIMES})
    for c in ORDER_TIMES:
        o = o.filter(F.col(c).isNotNull())
    return o.withColumn("order_status", F.upper(F.trim("order_status")))


def silver_orders(orders: DataFrame, ctx: RunContext = RunContext(), k: float = 1.5) -> DataFrame:
    """Consistently ordered orders without delivery-day outliers (quartiles taken before the drops)."""
    o = order_candidates(orders).withColumn(
        "_days", day_diff(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    )
    f = iqr_fences(quartiles(o, "_days"), k).select("lower_fence", "upper_fence")
    p, a, cr, d, e = (F.col(c) for c in ORDER_TIMES)
    out = (
        attach_scalars(o, f)
        .filter(~((d < p) | (d < cr) | (a < p) | (e < p)))
        .filter(F.col("_days").between(F.col("lower_fence"), F.col("upper_fence")))
        .select("order_id", "customer_id", "order_status", *ORDER_TIMES)
    )
    return _loaded(out, ctx)


def category_translation(products: DataFrame) -> DataFrame:
    """Stand-in translation table: every distinct category (trimmed, lower case) maps to itself with
    '_' read as a space, except the one category that has no translation."""
    c = products.select(F.lower(F.trim("product_category_name")).alias("product_category_name")).filter(
        F.col("product_category_name").isNotNull() & (F.col("product_category_name") != "categoria_sem_traducao")
    ).distinct()
    return c.withColumn("product_category_name_english", F.regexp_replace("product_category_name", "_", " "))


MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
SIDES = ("product_length_cm", "product_height_cm", "product_width_cm")


def silver_products(products: DataFrame, translation: DataFrame | None = None, ctx: RunContext = RunContext()) -> DataFrame:
    """Translated category, measures imputed from category then global means, clamped weight and sides.

    Category means use only rows with weight and all three sides; the translation table is small
    (one row per category) and is broadcast.
    """
    t = translation if translation is not None else category_translation(products)
    p = dedup_best(
        products.filter(F.col("product_id").isNotNull()),
        ["product_id"],
        [F.col("product_category_name").asc_nulls_last(), *[F.col(m).asc_nulls_last() for m in MEASURES]],
    )
    p = p.withColumn("_pt", F.lower(F.trim("product_category_name")))
    p = p.join(t.withColumnRenamed("product_category_name", "_pt"), "_pt", "left")
    p = p.withColumn("category", F.coalesce("product_category_name_english", "_pt", F.lit("uncategorized")))
    complete = F.col("product_weight_g").isNotNull() & F.col(SIDES[0]).isNotNull() & F.col(SIDES[1]).isNotNull() & F.col(SIDES[2]).isNotNull()
    p = impute_by_group(p, list(MEASURES), "category", complete)
    w = F.col("product_weight_g")
    sides_bad = [(F.col(s) <= 0) | (F.col(s) > 200) for s in SIDES]
    outlier = (w < 10) | (w > 50000) | sides_bad[0] | sides_bad[1] | sides_bad[2]
    side = {s: F.when(F.col(s) <= 0, F.lit(1.0)).when(F.col(s) > 200, F.lit(200.0)).otherwise(F.col(s)) for s in SIDES}
    out = p.select(
        "product_id",
        F.col("category").alias("product_category_name"),
        F.round("product_name_lenght").cast("int").alias("product_name_length"),
        F.round("product_description_lenght").cast("int").alias("product_description_length"),
        F.round(F.coalesce("product_photos_qty", F.lit(0.0))).cast("int").alias("product_photos_qty"),
        clamp(w, lo=10, hi=50000).cast("decimal(10,2)").alias("product_weight_g"),
        *[side[s].cast("decimal(10,2)").alias(s) for s in SIDES],
        (side[SIDES[0]] * side[SIDES[1]] * side[SIDES[2]]).cast("decimal(15,2)").alias("product_volume_cm3"),
        (F.col("category") == "uncategorized").alias("is_uncategorized"),
        F.coalesce(outlier, F.lit(False)).alias("has_outlier_dimensions"),
    )
    return _loaded(out, ctx)


def silver_geolocation(points: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Points inside the country box, 5-digit ZIP, accent-free city; per ZIP the city and state with
    the most distinct points (ties by spelling) and that spelling's median coordinates."""
    g = points.filter(
        F.col("geolocation_lat").between(-34.0, 5.0)
        & F.col("geolocation_lng").between(-74.0, -34.0)
        & F.col("geolocation_zip_code_prefix").isNotNull()
    ).select(
        F.lpad(F.col("geolocation_zip_code_prefix").cast("string"), 5, "0").alias("geolocation_zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("lat"),
        F.col("geolocation_lng").cast("double").alias("lng"),
        normalize_text(F.col("geolocation_city")).alias("geolocation_city"),
        F.upper(F.trim("geolocation_state")).alias("geolocation_state"),
    ).distinct()
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    v = g.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_points"),
        F.median("lat").alias("geolocation_lat"),
        F.median("lng").alias("geolocation_lng"),
    )
    v = dedup_best(v, ["geolocation_zip_code_prefix"], [F.col("_points").desc(), F.col("geolocation_city").asc(), F.col("geolocation_state").asc()])
    out = v.select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_lat").cast("decimal(10,8)").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("decimal(11,8)").alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )
    return _loaded(out, ctx)


# The 27 two-letter state codes accepted for sellers.
STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA", "PB", "PR",
    "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)


def silver_sellers(sellers: DataFrame, ctx: RunContext = RunContext(), one_per_zip: bool = True) -> DataFrame:
    """Padded ZIP and normalised city; one row per seller, then (by default) one seller per ZIP,
    then ZIP 1000..99999 and a valid state. Rows with a NULL or blank field are dropped first."""
    s = sellers.select(
        blank_to_null(F.col("seller_id")).alias("seller_id"),
        F.col("seller_zip_code_prefix").alias("_zip"),
        blank_to_null(normalize_text(F.col("seller_city"))).alias("seller_city"),
        F.upper(blank_to_null(F.col("seller_state"))).alias("seller_state"),
    ).dropna()
    s = dedup_best(s, ["seller_id"], [F.col("_zip").asc(), F.col("seller_state").asc(), F.col("seller_city").asc()])
    if one_per_zip:
        s = dedup_best(s, ["_zip"], [F.col("seller_id").asc()])
    s = s.filter(F.col("_zip").between(1000, 99999) & F.col("seller_state").isin(*STATES))
    out = s.select(
        "seller_id",
        F.lpad(F.col("_zip").cast("string"), 5, "0").alias("seller_zip_code_prefix"),
        "seller_city",
        "seller_state",
    )
    return _loaded(out, ctx)


def kept_orders(clean_orders: DataFrame) -> DataFrame:
    """Clean orders whose status counts for sales (cancelled and unavailable ones left out)."""
    return clean_orders.filter(~F.upper(F.col("order_status")).isin(*EXCLUDED_STATUSES))


# Reference SQL (DuckDB dialect) over the raw tables registered as views, used to test the jobs.
SILVER_CUSTOMERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id, customer_city NULLS LAST, customer_state NULLS LAST) AS rn
  FROM shop_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT customer_id, customer_unique_id, CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix,
       trim(lower(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM ranked WHERE rn = 1
"""

PAYMENT_CANDIDATES_SQL = """
SELECT order_id, payment_sequential,
  CASE WHEN lower(trim(payment_type)) IN ('credit_card', 'credit card', 'card') THEN 'credit_card'
       WHEN lower(trim(payment_type)) IN ('boleto', 'bank_slip', 'bank slip') THEN 'boleto'
       WHEN lower(trim(payment_type)) IN ('voucher', 'gift_card') THEN 'voucher'
       WHEN lower(trim(payment_type)) IN ('debit_card', 'debit card') THEN 'debit_card'
       WHEN lower(trim(payment_type)) IN ('not_defined', 'undefined', 'unknown') THEN 'not_defined'
       ELSE lower(trim(payment_type)) END AS payment_type,
  payment_installments, CAST(round(payment_value, 2) AS DECIMAL(10,2)) AS payment_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential
                               ORDER BY payment_value DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_type NULLS LAST) AS rn
  FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
) WHERE rn = 1
"""

SILVER_PAYMENTS_SQL = f"""
WITH c AS ({PAYMENT_CANDIDATES_SQL}),
q AS (SELECT quantile_cont(CAST(payment_value AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(payment_value AS DOUBLE), 0.75) AS q3 FROM c)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM c, q
WHERE payment_installments > 0 AND payment_value > 0
  AND CAST(payment_value AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

SILVER_ORDERS_SQL = """
WITH base AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND customer_id IS NOT NULL AND trim(customer_id) <> ''
    AND order_status IS NOT NULL AND trim(order_status) <> ''
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC, order_approved_at, order_delivered_carrier_date,
                               order_delivered_customer_date, order_estimated_delivery_date, order_status) AS rn
  FROM base
), parsed AS (
  SELECT order_id, customer_id, upper(trim(order_status)) AS order_status,
    try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p, try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS a,
    try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS c, try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS d,
    try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS e
  FROM ranked WHERE rn = 1
), ok AS (
  SELECT *, CAST(d AS DATE) - CAST(p AS DATE) AS days FROM parsed
  WHERE p IS NOT NULL AND a IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL
), q AS (SELECT quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.75) AS q3 FROM ok)
SELECT order_id, customer_id, order_status, p AS order_purchase_timestamp, a AS order_approved_at, c AS order_delivered_carrier_date,
       d AS order_delivered_customer_date, e AS order_estimated_delivery_date, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM ok, q
WHERE NOT (d < p OR d < c OR a < p OR e < p) AND days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""
