"""How customers react and return: review scores by delivery delay, and monthly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Orders in these states are no purchases.
NOT_BOUGHT = ("CANCELED", "CANCELLED", "UNAVAILABLE")


def delay_review_scores(logistics: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per day after (or, negative, before) the estimated date: delivered orders and how they were reviewed.

    Reviews are reduced per order first, so an order with several counts once among the orders. Without
    reviews the mean and shares are NULL.
    """
    score = F.col("review_score")
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(score).alias("_scored"), F.sum(score).alias("_sum"),
        F.count_if(score <= 2).alias("_low"), F.count_if(score >= 4).alias("_high"),
    )
    late = logistics.select("order_id", (-F.col("delivery_vs_estimate_days")).cast("int").alias("days_late"))

    def per_review(c: str):
        return F.try_divide(F.sum(c).cast("double"), F.sum("_scored"))

    return late.join(per_order, "order_id", "left").groupBy("days_late").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("reviews"),
        per_review("_sum").alias("avg_review_score"),
        (100 * per_review("_low")).alias("low_score_percentage"),
        (100 * per_review("_high")).alias("high_score_percentage"),
    )


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: persons who bought, their orders and their share.

    A person is a ``customer_unique_id`` and may hold several customer ids. Orders are reduced to one
    row per person and month before the first month is looked up.
    """
    bought = orders.filter(~F.coalesce(F.col("order_status").isin(*NOT_BOUGHT), F.lit(False)))
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    active = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("customer_unique_id", month).agg(F.count(F.lit(1)).alias("_orders"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    found = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"), F.sum("_orders").alias("orders"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_persons", "orders", (F.col("active_persons") / F.col("cohort_size")).alias("retention_rate")
    )
