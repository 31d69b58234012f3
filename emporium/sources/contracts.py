"""Feed contracts and table schemas.

Each of the nine marketplace feeds arrives as one CSV file whose header must
hold exactly the contracted column set (order free).  Bronze keeps every
payload column as text plus the load time and the file's base name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedContract:
    """One raw feed: its name, bronze table, default file name and columns."""

    feed: str
    table: str
    file_name: str
    columns: tuple[str, ...]

    @property
    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.columns]
        fields += [
            T.StructField("loaded_at", T.TimestampNTZType(), False),
            T.StructField("source_file", T.StringType(), False),
        ]
        return T.StructType(fields)


# The nine feeds in load order; column names as contracted (including the
# 'lenght' spelling of the product feed).
FEEDS: tuple[FeedContract, ...] = (
    FeedContract("orders", "raw_orders", "orders.csv", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")),
    FeedContract("items", "raw_order_items", "order_items.csv", (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")),
    FeedContract("payments", "raw_payments", "payments.csv", (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")),
    FeedContract("reviews", "raw_reviews", "reviews.csv", (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp")),
    FeedContract("customers", "raw_customers", "customers.csv", (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")),
    FeedContract("sellers", "raw_sellers", "sellers.csv", (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    FeedContract("products", "raw_products", "products.csv", (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
    FeedContract("geolocation", "raw_geolocation", "geolocation.csv", (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state")),
    FeedContract("translation", "raw_translation", "category_translation.csv", (
        "product_category_name", "product_category_name_english")),
)

FEED_BY_NAME = {f.feed: f for f in FEEDS}
FEED_BY_TABLE = {f.table: f for f in FEEDS}
RAW_TABLES = tuple(f.table for f in FEEDS)

# Text read as NULL besides the empty field: the default NA tokens of the
# common CSV readers.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(), "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(spec: str) -> T.StructType:
    """Schema from 'name type, ...' text using the few column types of these tables."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


# Silver entity tables: typed, one current row per key, stamped when written.
SILVER_SCHEMAS: dict[str, T.StructType] = {
    "geolocation": _schema(
        "zip_code_prefix string, latitude double, longitude double, city string, state string, "
        "processed_at timestamp_ntz"),
    "customers": _schema(
        "customer_id string, customer_unique_id string, zip_code_prefix string, city string, state string, "
        "processed_at timestamp_ntz"),
    "sellers": _schema(
        "seller_id string, zip_code_prefix string, city string, state string, processed_at timestamp_ntz"),
    "products": _schema(
        "product_id string, category_name_english string, product_weight_g bigint, product_length_cm bigint, "
        "product_height_cm bigint, product_width_cm bigint, processed_at timestamp_ntz"),
    "orders": _schema(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "is_chronologically_valid boolean, processed_at timestamp_ntz"),
    "order_items": _schema(
        "order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(10,2), "
        "freight_value decimal(10,2), processed_at timestamp_ntz"),
    "payments": _schema(
        "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
        "payment_value decimal(10,2), processed_at timestamp_ntz"),
    "reviews": _schema(
        "review_id string, order_id string, review_score bigint, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, processed_at timestamp_ntz"),
}

# Keys of each silver table.
SILVER_KEYS: dict[str, tuple[str, ...]] = {
    "geolocation": ("zip_code_prefix",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
}

# Silver table fed by each raw table, and the audit entity names.
SILVER_SOURCE = {
    "geolocation": "raw_geolocation",
    "customers": "raw_customers",
    "sellers": "raw_sellers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "payments": "raw_payments",
    "reviews": "raw_reviews",
}

# Declared widths (characters) of the width-limited silver columns.
ID_WIDTH = 32
SILVER_WIDTHS: dict[str, dict[str, int]] = {
    "geolocation": {"zip_code_prefix": 15, "city": 100, "state": 10},
    "customers": {"customer_id": ID_WIDTH, "customer_unique_id": ID_WIDTH, "zip_code_prefix": 15,
                  "city": 100, "state": 10},
    "sellers": {"seller_id": ID_WIDTH, "zip_code_prefix": 15, "city": 100, "state": 10},
    "products": {"product_id": ID_WIDTH, "category_name_english": 100},
    "orders": {"order_id": ID_WIDTH, "customer_id": ID_WIDTH, "order_status": 20},
    "order_items": {"order_id": ID_WIDTH, "product_id": ID_WIDTH, "seller_id": ID_WIDTH},
    "payments": {"order_id": ID_WIDTH, "payment_type": 20},
    "reviews": {"review_id": ID_WIDTH, "order_id": ID_WIDTH},
}

# Ledger tables written next to the silver entities.
AUDIT_LOG_SCHEMA = _schema(
    "audit_id bigint, metric_category string, source_entity string, anomaly_description string, "
    "records_affected_count bigint, logged_at_utc timestamp_ntz")
REFERENTIAL_LOG_SCHEMA = _schema(
    "source_table string, target_table string, violating_key string, orphan_count bigint, "
    "logged_at timestamp_ntz")
