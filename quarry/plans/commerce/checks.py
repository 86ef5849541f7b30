"""Check suites for the marketplace tables: raw key, value and type checks, and clean-table suites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ...operators.checks import Check, run_checks, type_checks

AS_OF = "2025-01-01"

# Key checks on the raw tables.
RAW_KEY_CHECKS = {
    "shop_customers": [Check("customer_id", "not_null"), Check("customer_id", "unique")],
    "shop_orders": [Check("order_id", "not_null"), Check("order_id", "unique")],
    "order_items": [Check("order_id,order_item_id", "unique_combination")],
    "payments": [Check("order_id,payment_sequential", "unique_combination")],
    "reviews": [Check("review_id", "not_null"), Check("review_id", "unique")],
    "products": [Check("product_id", "not_null"), Check("product_id", "unique")],
}

# Order statuses the marketplace uses.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")

# Value checks on the raw tables.
RAW_VALUE_CHECKS = {
    "shop_orders": [
        Check("order_status", "accepted_values", {"values": ORDER_STATUSES}),
        Check("order_purchase_timestamp", "recency", {"days": 3650, "as_of": AS_OF}),
    ],
    "shop_customers": [
        Check("customer_city", "not_empty_string"),
        Check("customer_state", "matches", {"pattern": "[A-Z]{2}"}),
        Check("customer_id", "length_between", {"min": 32, "max": 32}),
    ],
    "reviews": [Check("review_score", "between", {"min": 1, "max": 5})],
    "order_items": [
        Check("price", "between", {"min": 0, "max": 10000}),
        Check("freight_value", "mean_between", {"min": 0, "max": 100}),
    ],
    "payments": [Check("payment_type", "not_constant")],
}

_BIGINT = ("customer_zip_code_prefix", "payment_sequential", "payment_installments", "review_score")
_DOUBLE = (
    "price", "freight_value", "payment_value", "product_name_lenght", "product_description_lenght",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)


def expected_raw_types(tables: dict[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Expected stored type of every raw column: bigint and double for the listed measures, else string."""
    out = {}
    for name, df in tables.items():
        out[name] = {c: ("bigint" if c in _BIGINT else "double" if c in _DOUBLE else "string") for c in df.columns}
    return out


def raw_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([run_checks(tables[t], t, cs) for t, cs in RAW_KEY_CHECKS.items()])


def raw_value_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([run_checks(tables[t], t, cs) for t, cs in RAW_VALUE_CHECKS.items()])


def raw_type_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return type_checks(spark, tables, expected_raw_types(tables))


# States of the federation, for clean-table checks.
STATES_PATTERN = "[A-Z]{2}"

# Check suites of the clean tables. Warn thresholds keep a handful of known oddities from failing a run.
CLEAN_SUITES = {
    "customers": [
        Check("customer_id", "not_null"), Check("customer_id", "unique"),
        Check("customer_unique_id", "not_null"), Check("customer_city", "not_empty_string", severity="warn"),
        Check("customer_state", "matches", {"pattern": STATES_PATTERN}),
        Check("customer_id", "length_between", {"min": 32, "max": 32}),
    ],
    "orders": [
        Check("order_id", "not_null"), Check("order_id", "unique"), Check("customer_id", "not_null"),
        Check("order_status", "accepted_values", {"values": tuple(s.upper() for s in ORDER_STATUSES)}),
        Check("order_purchase_timestamp", "not_null"),
        Check("order_delivered_customer_date", "expression_is_true", {"expression": "order_delivered_customer_date >= order_purchase_timestamp"}),
        Check("order_purchase_timestamp", "recency", {"days": 3650, "as_of": AS_OF}),
    ],
    "order_items": [
        Check("order_id,order_item_id", "unique_combination"), Check("product_id", "not_null"),
        Check("seller_id", "not_null"), Check("price", "between", {"min": 0, "max": 10000}, severity="warn"),
        Check("freight_value", "mean_between", {"min": 0, "max": 100}),
        Check("order_item_id", "matches", {"pattern": "[0-9]+"}),
    ],
    "payments": [
        Check("order_id,payment_sequential", "unique_combination"),
        Check("payment_type", "accepted_values", {"values": ("credit_card", "boleto", "voucher", "debit_card", "not_defined")}, severity="warn"),
        Check("payment_value", "expression_is_true", {"expression": "payment_value > 0"}),
        Check("payment_installments", "expression_is_true", {"expression": "payment_installments > 0"}),
        Check("payment_type", "not_constant"),
    ],
    "reviews": [
        Check("review_id", "not_null"), Check("review_id", "unique"), Check("order_id", "not_null"),
        Check("review_score", "between", {"min": 1, "max": 5}),
        Check("review_creation_date", "not_null"),
        Check("review_comment_title", "not_empty_string"),
    ],
    "products": [
        Check("product_id", "not_null"), Check("product_id", "unique"),
        Check("product_category_name", "not_null"),
        Check("product_weight_g", "between", {"min": 10, "max": 50000}),
        *[Check(side, "expression_is_true", {"expression": f"{side} > 0 AND {side} <= 200"}) for side in ("product_length_cm", "product_height_cm", "product_width_cm")],
        Check("product_photos_qty", "expression_is_true", {"expression": "product_photos_qty >= 0"}),
    ],
    "sellers": [
        Check("seller_id", "not_null"), Check("seller_id", "unique"),
        Check("seller_id", "length_between", {"min": 32, "max": 32}, severity="warn"),
        Check("seller_zip_code_prefix", "unique", severity="warn"),
        Check("seller_zip_code_prefix", "matches", {"pattern": "[0-9]{5}"}),
        Check("seller_zip_code_prefix", "expression_is_true", {"expression": "cast(seller_zip_code_prefix AS int) BETWEEN 1000 AND 99999"}, severity="warn"),
        Check("seller_city", "not_empty_string"), Check("seller_state", "matches", {"pattern": STATES_PATTERN}),
    ],
    "geolocation": [
        Check("geolocation_zip_code_prefix", "not_null"), Check("geolocation_zip_code_prefix", "unique"),
        Check("geolocation_zip_code_prefix", "matches", {"pattern": "[0-9]{5}"}),
        Check("geolocation_lat", "between", {"min": -34, "max": 5}), Check("geolocation_lng", "between", {"min": -74, "max": -34}),
        Check("geolocation_city", "not_empty_string", severity="warn"), Check("geolocation_state", "matches", {"pattern": STATES_PATTERN}),
    ],
}


def quality_suite(clean: dict[str, DataFrame]) -> DataFrame:
    """Run every clean-table suite present in ``clean`` and grade each failure count."""
    return _union([run_checks(clean[t], t, cs) for t, cs in CLEAN_SUITES.items() if t in clean])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
