"""Declared schemas of the nine raw marketplace exports.

Column spellings follow the exports (``lenght`` included). ``REQUIRED`` lists
the columns a row may not leave empty; a row that does is quarantined on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "customer_accounts": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns that must be filled in every row of each export.
REQUIRED: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_estimated_delivery_date"),
    "customer_accounts": ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                          "customer_city", "customer_state"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"),
    "products": ("product_id",),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "order_reviews": ("review_id", "order_id", "review_creation_date", "review_answer_timestamp"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}

# The columns that tell which stored row a later record replaces. Tables without a key only grow.
MERGE_KEYS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id",),
    "customer_accounts": ("customer_id",),
    "geolocation": (),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "order_reviews": (),
    "order_payments": ("order_id", "payment_sequential"),
    "sellers": ("seller_id",),
}
