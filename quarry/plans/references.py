"""Referential check of the raw tables: keys that the table they refer to does not hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Referring table, key column (of the same name on both sides) and the table referred to.
REFERENCES = (
    ("ratings", "movieId", "movies"),
    ("tags", "movieId", "movies"),
    ("links", "movieId", "movies"),
    ("genome_scores", "movieId", "movies"),
    ("genome_scores", "tagId", "genome_tags"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
)


def orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """One row: rows of ``child`` with a key, rows whose key ``parent`` lacks, and distinct such keys.

    Keys are counted before the join, so a key that fills much of the table is one row there. NULL keys
    are never orphans.
    """
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    known = parent.select(column).distinct().withColumn("_known", F.lit(True))
    missing = F.col("_known").isNull()
    return keys.join(known, column, "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("key_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(missing).alias("orphan_keys"),
    )


def raw_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """A row per reference of the raw tables, with status 'error' where it has orphans."""
    found = [
        orphan_keys(read_table(spark, root, child), read_table(spark, root, parent), column).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"),
            "key_rows", "orphan_rows", "orphan_keys",
            F.when(F.col("orphan_rows") == 0, "pass").otherwise("error").alias("status"),
        )
        for child, column, parent in REFERENCES
    ]
    return reduce(DataFrame.unionAll, found)
