"""Marketplace jobs over a folder of raw tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ...operators.audit import RunContext
from ...session import materialize, new_dir, shared_dir, use_utc
from ...sources import storage as S
from ...sources.tables import read_table, table_path
from . import audit as AU
from . import behaviour as B
from . import checks as K
from . import clean as C
from . import marts as M

CTX = RunContext()
# The last day of order data: growth compares the month and year holding it with the ones before.
GROWTH_AS_OF = "2024-12-31"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_customers(_raw(spark, root, "shop_customers"), CTX)


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_order_items(_raw(spark, root, "order_items"), CTX)


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_payments(_raw(spark, root, "payments"))


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_reviews(_raw(spark, root, "reviews"), CTX)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_orders(_raw(spark, root, "shop_orders"), CTX)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_products(_raw(spark, root, "products"), None, CTX)


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    return C.silver_sellers(_raw(spark, root, "sellers"), CTX)


def seller_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_seller(clean_sellers(spark, root), CTX)


def located_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Dimension of all valid sellers, those that share a ZIP included, so that each keeps its sales."""
    return M.dim_seller(C.silver_sellers(_raw(spark, root, "sellers"), CTX, one_per_zip=False), CTX)


def delay_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return B.delay_review_scores(logistics_fact(spark, root), review_fact(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return B.customer_retention(clean_orders(spark, root), clean_customers(spark, root))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_customer(clean_customers(spark, root), clean_orders(spark, root), CTX)


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_product(clean_products(spark, root), CTX)


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.facts_sales(clean_orders(spark, root), clean_order_items(spark, root), clean_payments(spark, root), CTX)


def logistics_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.facts_logistics(clean_orders(spark, root), CTX)


def payment_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.facts_payments(clean_payments(spark, root), CTX)


def review_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.facts_reviews(clean_reviews(spark, root), CTX)


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.vm_delivery_performance(logistics_fact(spark, root))


def review_score_analysis(spark: SparkSession, root: str) -> DataFrame:
    return M.vm_review_score_analysis(review_fact(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.vm_product_performance(
        product_dimension(spark, root), sales_fact(spark, root), review_fact(spark, root), clean_order_items(spark, root)
    )


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.vm_seller_performance(
        located_sellers(spark, root), sales_fact(spark, root), review_fact(spark, root), logistics_fact(spark, root),
        clean_order_items(spark, root),
    )


def seller_geography(spark: SparkSession, root: str) -> DataFrame:
    return M.seller_geography(located_sellers(spark, root), sales_fact(spark, root), logistics_fact(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Customer view. Clean orders feed four of its inputs, so they are materialised once."""
    orders = materialize(clean_orders(spark, root))
    return M.vw_customer_360(
        M.dim_customer(clean_customers(spark, root), orders, CTX),
        M.facts_sales(orders, clean_order_items(spark, root), clean_payments(spark, root), CTX),
        review_fact(spark, root), M.facts_logistics(orders, CTX), orders,
    )


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.vw_category_translation(sales_fact(spark, root), product_dimension(spark, root), review_fact(spark, root))


def wide_sales(spark: SparkSession, root: str) -> DataFrame:
    return M.vm_sales_orders_fact(
        sales_fact(spark, root), customer_dimension(spark, root), located_sellers(spark, root), product_dimension(spark, root),
        logistics_fact(spark, root), review_fact(spark, root),
    )


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row customer KPI; the customer view feeds two passes (aggregates and exact median), so
    it is materialised once."""
    return M.kpi_customer_metrics(materialize(customer_360(spark, root)), CTX)


def logistics_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_logistics_metrics(delivery_performance(spark, root), CTX)


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_product_performance(product_performance(spark, root), CTX)


def seller_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_seller_metrics(seller_performance(spark, root), CTX)


def review_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_review_metrics(review_score_analysis(spark, root), CTX)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row sales KPI; clean orders feed the sales, customer and logistics inputs and the cancel
    rate, so they are materialised once."""
    orders = materialize(clean_orders(spark, root))
    sales = M.facts_sales(orders, clean_order_items(spark, root), clean_payments(spark, root), CTX)
    wide = M.vm_sales_orders_fact(
        sales, M.dim_customer(clean_customers(spark, root), orders, CTX), located_sellers(spark, root), product_dimension(spark, root),
        M.facts_logistics(orders, CTX), review_fact(spark, root),
    )
    return M.kpi_sales_metrics(wide, orders, CTX, growth_as_of=GROWTH_AS_OF)


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return M.revenue_growth(clean_orders(spark, root), clean_payments(spark, root), GROWTH_AS_OF)


def zip_city_spelling(spark: SparkSession, root: str) -> DataFrame:
    return AU.zip_city_spelling(_raw(spark, root, "shop_customers"))


def payment_fences(spark: SparkSession, root: str) -> DataFrame:
    return AU.payment_fence_audit(_raw(spark, root, "payments"))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: _raw(spark, root, t) for t in S.COMMERCE_TABLES}


def raw_key_checks(spark: SparkSession, root: str) -> DataFrame:
    return K.raw_key_checks(_raw_tables(spark, root))


def raw_value_checks(spark: SparkSession, root: str) -> DataFrame:
    return K.raw_value_checks(_raw_tables(spark, root))


def raw_type_checks(spark: SparkSession, root: str) -> DataFrame:
    return K.raw_type_checks(spark, _raw_tables(spark, root))


def clean_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "customers": clean_customers(spark, root),
        "orders": clean_orders(spark, root),
        "order_items": clean_order_items(spark, root),
        "payments": clean_payments(spark, root),
        "reviews": clean_reviews(spark, root),
        "products": clean_products(spark, root),
        "sellers": clean_sellers(spark, root),
    }


def quality_suite(spark: SparkSession, root: str, places: DataFrame | None = None) -> DataFrame:
    """Grade the clean tables; ``places`` are raw geolocation points, where there are any."""
    clean = clean_tables(spark, root)
    if places is not None:
        clean["geolocation"] = C.silver_geolocation(places, CTX)
    return K.quality_suite(clean)


def ingest_raw(spark: SparkSession, root: str) -> DataFrame:
    """Append each raw marketplace file to its upper-case table under the shared folder."""
    use_utc(spark)
    files = {t: table_path(root, t) for t in S.COMMERCE_TABLES}
    return S.ingest_files(spark, files, f"{shared_dir(spark)}/raw_commerce", naming=S.upper_name, mode="append")


def reviews_report(spark: SparkSession, root: str) -> DataFrame:
    """Write clean reviews as a CSV report (NULL as N/A) and return the report read back as text."""
    path = new_dir(spark, "reports/reviews")
    S.export_report(clean_reviews(spark, root).drop("loaded_at"), path)
    return S.read_report(spark, path)


def build_layers(spark: SparkSession, root: str, places: DataFrame | None = None) -> DataFrame:
    """Whole marketplace job: load raw files, build the clean tables, run their check suites, then
    dimensions, facts, views and KPIs in dependency order. Clean tables and facts are written to
    the shared folder and read back (cutting lineage); views and KPIs are computed from them.
    Returns one row per output with its row count and, for checks, the number of errors. ``places``
    are raw geolocation points, where there are any.
    """
    use_utc(spark)
    base = new_dir(spark, "warehouse/commerce")
    out: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        r = spark.read.parquet(path)
        out.append((name, r.count()))
        return r

    files = {t: table_path(root, t) for t in (*S.COMMERCE_TABLES, "sellers")}
    loaded = S.ingest_files(spark, files, f"{base}/raw", naming=S.upper_name, mode="overwrite")
    out.append(("ingest_failures", loaded.filter("status = 'FAILED'").count()))
    raw = {t: spark.read.parquet(f"{base}/raw/{S.upper_name(files[t])}") for t in files}
    cl = {
        "customers": put("silver_customers", C.silver_customers(raw["shop_customers"], CTX)),
        "orders": put("silver_orders", C.silver_orders(raw["shop_orders"], CTX)),
        "order_items": put("silver_order_items", C.silver_order_items(raw["order_items"], CTX)),
        "payments": put("silver_payments", C.silver_payments(raw["payments"])),
        "reviews": put("silver_reviews", C.silver_reviews(raw["reviews"], CTX)),
        "products": put("silver_products", C.silver_products(raw["products"], None, CTX)),
        "sellers": put("silver_sellers", C.silver_sellers(raw["sellers"], CTX)),
    }
    if places is not None:
        cl["geolocation"] = put("silver_geolocation", C.silver_geolocation(places, CTX))
        put("dim_geolocation", M.dim_geolocation(cl["geolocation"], CTX))
    checks = put("quality_results", K.quality_suite(cl))
    out.append(("quality_errors", checks.filter("status = 'error'").count()))
    dc = put("dim_customer", M.dim_customer(cl["customers"], cl["orders"], CTX))
    dp = put("dim_product", M.dim_product(cl["products"], CTX))
    ds = put("dim_seller", M.dim_seller(C.silver_sellers(raw["sellers"], CTX, one_per_zip=False), CTX))
    fs = put("facts_sales", M.facts_sales(cl["orders"], cl["order_items"], cl["payments"], CTX))
    fl = put("facts_logistics", M.facts_logistics(cl["orders"], CTX))
    put("facts_payments", M.facts_payments(cl["payments"], CTX))
    fr = put("facts_reviews", M.facts_reviews(cl["reviews"], CTX))
    wide = M.vm_sales_orders_fact(fs, dc, ds, dp, fl, fr)
    c360 = put("vw_customer_360", M.vw_customer_360(dc, fs, fr, fl, cl["orders"]))
    pp = put("vm_product_performance", M.vm_product_performance(dp, fs, fr, cl["order_items"]))
    sp = put("vm_seller_performance", M.vm_seller_performance(ds, fs, fr, fl, cl["order_items"]))
    put("kpi_sales_metrics", M.kpi_sales_metrics(wide, cl["orders"], CTX, growth_as_of=GROWTH_AS_OF))
    put("kpi_customer_metrics", M.kpi_customer_metrics(c360, CTX))
    put("kpi_product_performance", M.kpi_product_performance(pp, CTX))
    put("kpi_seller_metrics", M.kpi_seller_metrics(sp, CTX))
    put("kpi_logistics_metrics", M.kpi_logistics_metrics(M.vm_delivery_performance(fl), CTX))
    put("kpi_review_metrics", M.kpi_review_metrics(M.vm_review_score_analysis(fr), CTX))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivery performance per customer state over clean delivered orders."""
    return M.delivery_by_state(logistics_fact(spark, root), clean_customers(spark, root))
