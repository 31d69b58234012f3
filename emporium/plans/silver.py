"""Silver entity models: clean, gate, deduplicate and upsert raw change rows.

Each entity has three steps so the batch job, the per-load streaming job and
the analytics can share them:

- ``prepare_*(raw)``: normalise and parse, drop rows failing the entity's
  gates; keeps ``loaded_at`` for ordering.
- ``winners_*(prepared)``: one row per key (see ``silver_dedup``).
- ``silver_*(changes, current, now)``: prepare, pick winners, stamp
  ``processed_at`` and upsert into the current snapshot (``None`` for an
  empty table).

Text widths are enforced on the published rows: an over-long value fails the
query instead of returning rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import (
    UNASSIGNED,
    as_timestamp,
    clamp_negative,
    clean_text,
    enforce_width,
    normalize_id,
    normalize_label,
    normalize_zip,
    try_double,
    try_int,
    try_money,
    try_timestamp,
    within_bounds,
)
from emporium.operators import silver_dedup, upsert, upsert_columns
from emporium.sources.contracts import SILVER_KEYS, SILVER_SCHEMAS, SILVER_WIDTHS

# Columns an order update may change; all others keep their first inserted value.
ORDER_UPDATE_COLUMNS = ("order_status", "order_delivered_customer_date")


def payload_columns(table: str) -> list[str]:
    """Silver columns of a table without the ``processed_at`` stamp."""
    return [f.name for f in SILVER_SCHEMAS[table].fields if f.name != "processed_at"]


def enforce_widths(df: DataFrame, table: str) -> DataFrame:
    """Fail the query when a width-limited column holds an over-long value.

    ``df`` must hold the table's silver columns, in schema order.
    """
    limits = SILVER_WIDTHS[table]
    return df.select(*[
        enforce_width(F.col(c), limits[c], f"{table}.{c}").alias(c) if c in limits else F.col(c)
        for c in (f.name for f in SILVER_SCHEMAS[table].fields)
    ])


def _publish(winners: DataFrame, table: str, current: DataFrame | None, now) -> DataFrame:
    stamped = enforce_widths(winners.withColumn("processed_at", as_timestamp(now)), table)
    return upsert(current, stamped, list(SILVER_KEYS[table]))


# ------------------------------------------------------------ geolocation

def prepare_geolocation(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """In-bounds points with a zip: trimmed zip, parsed coordinates, cleaned city and state."""
    pts = raw.filter(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        normalize_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        try_double("geolocation_lat").alias("latitude"),
        try_double("geolocation_lng").alias("longitude"),
        clean_text("geolocation_city").alias("city"),
        normalize_label("geolocation_state").alias("state"),
        "loaded_at", *keep,
    )
    return pts.filter(within_bounds("latitude", "longitude"))


def winners_geolocation(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Centroid, greatest city and greatest state per zip (and per ``by`` columns)."""
    keys = ["zip_code_prefix"] + (by or [])
    return prepared.groupBy(*keys).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.max("city").alias("city"),
        F.max("state").alias("state"),
    )


def silver_geolocation(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """A zip's centroid from this batch's points replaces the stored row."""
    return _publish(winners_geolocation(prepare_geolocation(changes)), "geolocation", current, now)


# -------------------------------------------------------------- customers

def prepare_customers(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("customer_id").isNotNull()).select(
        normalize_id("customer_id").alias("customer_id"),
        normalize_id("customer_unique_id").alias("customer_unique_id"),
        normalize_zip("customer_zip_code_prefix").alias("zip_code_prefix"),
        normalize_label("customer_city").alias("city"),
        normalize_label("customer_state").alias("state"),
        "loaded_at",
    )


def winners_customers(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    return silver_dedup(prepared, ["customer_id"] + (by or []), ["loaded_at"], payload_columns("customers"))


def silver_customers(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """Newest load wins per customer id; city keeps every character."""
    return _publish(winners_customers(prepare_customers(changes)), "customers", current, now)


# ---------------------------------------------------------------- sellers

def prepare_sellers(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("seller_id").isNotNull()).select(
        normalize_id("seller_id").alias("seller_id"),
        normalize_zip("seller_zip_code_prefix").alias("zip_code_prefix"),
        normalize_label("seller_city").alias("city"),
        normalize_label("seller_state").alias("state"),
        "loaded_at",
    )


def winners_sellers(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    return silver_dedup(prepared, ["seller_id"] + (by or []), ["loaded_at"], payload_columns("sellers"))


def silver_sellers(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """Newest load wins per seller id."""
    return _publish(winners_sellers(prepare_sellers(changes)), "sellers", current, now)


# --------------------------------------------------------------- products

def category_lookup(translation: DataFrame) -> DataFrame:
    """One English category per cleaned raw category name.

    Reads every translation row given; the greatest cleaned English name wins,
    so repeats and load order do not matter.
    """
    return (
        translation.filter(F.col("product_category_name").isNotNull())
        .select(clean_text("product_category_name").alias("category_key"),
                clean_text("product_category_name_english").alias("category_name_english"))
        .groupBy("category_key")
        .agg(F.max("category_name_english").alias("category_name_english"))
    )


def prepare_products(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Products with a translated category (UNASSIGNED when missing) and integer sizes.

    ``lookup`` is ``category_lookup`` over the whole translation table; it is
    small (one row per category), and the join is planned from its measured
    size.
    """
    prods = raw.filter(F.col("product_id").isNotNull()).select(
        normalize_id("product_id").alias("product_id"),
        clean_text("product_category_name").alias("__category_key"),
        try_int("product_weight_g").alias("product_weight_g"),
        try_int("product_length_cm").alias("product_length_cm"),
        try_int("product_height_cm").alias("product_height_cm"),
        try_int("product_width_cm").alias("product_width_cm"),
        "loaded_at",
    )
    joined = prods.join(lookup.withColumnRenamed("category_key", "__category_key"), "__category_key", "left")
    return joined.select(
        "product_id",
        F.coalesce("category_name_english", F.lit(UNASSIGNED)).alias("category_name_english"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        "loaded_at", "__category_key",
    )


def winners_products(prepared: DataFrame, by: list[str] | None = None, keep_category_key: bool = False) -> DataFrame:
    cols = payload_columns("products") + (["__category_key"] if keep_category_key else [])
    return silver_dedup(prepared, ["product_id"] + (by or []), ["loaded_at"], cols)


def silver_products(changes: DataFrame, translation: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """Newest load wins per product; stored products are not retranslated."""
    prepared = prepare_products(changes, category_lookup(translation))
    return _publish(winners_products(prepared), "products", current, now)


# ----------------------------------------------------------------- orders

_ORDER_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def parse_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised ids and status and parsed times of every raw order row (no gates)."""
    return raw.select(
        normalize_id("order_id").alias("order_id"),
        normalize_id("customer_id").alias("customer_id"),
        normalize_label("order_status").alias("order_status"),
        *[try_timestamp(c).alias(c) for c in _ORDER_TIMES],
        F.col("order_delivered_customer_date").isNull().alias("__raw_delivery_null"),
        F.col("order_id").isNull().alias("__raw_id_null"),
        "loaded_at", *keep,
    )


def chronology_gate(delivered: Column, purchased: Column, raw_delivered_null: Column) -> Column:
    """Keep a row when delivery is not before purchase, or no delivery text was sent."""
    return F.coalesce(delivered >= purchased, F.lit(False)) | raw_delivered_null


def prepare_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    parsed = parse_orders(raw, keep)
    kept = parsed.filter(~F.col("__raw_id_null")).filter(
        chronology_gate(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"),
                        F.col("__raw_delivery_null")))
    return kept.drop("__raw_delivery_null", "__raw_id_null").withColumn("is_chronologically_valid", F.lit(True))


def winners_orders(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Latest parsed purchase wins, then latest load, then the greatest payload."""
    return silver_dedup(prepared, ["order_id"] + (by or []), ["order_purchase_timestamp", "loaded_at"],
                        payload_columns("orders"))


def silver_orders(changes: DataFrame, current: DataFrame | None, now,
                  update: tuple[str, ...] = ORDER_UPDATE_COLUMNS) -> DataFrame:
    """Insert new orders whole; a stored order takes only the ``update`` columns."""
    winners = winners_orders(prepare_orders(changes)).withColumn("processed_at", as_timestamp(now))
    winners = enforce_widths(winners, "orders")
    return upsert_columns(current, winners, ["order_id"], update, stamp="processed_at", now=as_timestamp(now))


# ------------------------------------------------------------ order items

def prepare_order_items(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    items = raw.filter(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()).select(
        normalize_id("order_id").alias("order_id"),
        try_int("order_item_id").alias("order_item_id"),
        normalize_id("product_id").alias("product_id"),
        normalize_id("seller_id").alias("seller_id"),
        clamp_negative(try_money("price")).alias("price"),
        clamp_negative(try_money("freight_value")).alias("freight_value"),
        "loaded_at", *extra,
    )
    return items.filter(F.col("order_item_id").isNotNull())


def winners_order_items(prepared: DataFrame, by: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    return silver_dedup(prepared, ["order_id", "order_item_id"] + (by or []), ["loaded_at"],
                        payload_columns("order_items") + (extra or []))


def silver_order_items(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """Newest load wins per order line; negative money is clamped to zero."""
    return _publish(winners_order_items(prepare_order_items(changes)), "order_items", current, now)


# --------------------------------------------------------------- payments

def prepare_payments(raw: DataFrame) -> DataFrame:
    pays = raw.filter(F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull()).select(
        normalize_id("order_id").alias("order_id"),
        try_int("payment_sequential").alias("payment_sequential"),
        normalize_label("payment_type").alias("payment_type"),
        try_int("payment_installments").alias("payment_installments"),
        try_money("payment_value").alias("payment_value"),
        "loaded_at",
    )
    return pays.filter(F.col("payment_sequential").isNotNull())


def winners_payments(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    return silver_dedup(prepared, ["order_id", "payment_sequential"] + (by or []), ["loaded_at"],
                        payload_columns("payments"))


def silver_payments(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """Newest load wins per payment; negative values are kept."""
    return _publish(winners_payments(prepare_payments(changes)), "payments", current, now)


# ---------------------------------------------------------------- reviews

def prepare_reviews(raw: DataFrame, keep_message: bool = False) -> DataFrame:
    extra = [F.col("review_comment_message").alias("__message")] if keep_message else []
    return raw.filter(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()).select(
        normalize_id("review_id").alias("review_id"),
        normalize_id("order_id").alias("order_id"),
        try_int("review_score").alias("review_score"),
        try_timestamp("review_creation_date").alias("review_creation_date"),
        try_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        "loaded_at",
        *extra,
    )


def winners_reviews(prepared: DataFrame, by: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Newest load, then latest answer, then latest creation, then greatest score."""
    cols = payload_columns("reviews") + (extra or [])
    return silver_dedup(prepared, ["review_id", "order_id"] + (by or []),
                        ["loaded_at", "review_answer_timestamp", "review_creation_date", "review_score"], cols)


def silver_reviews(changes: DataFrame, current: DataFrame | None, now) -> DataFrame:
    """One row per review and order; title and message are dropped."""
    return _publish(winners_reviews(prepare_reviews(changes)), "reviews", current, now)


# ------------------------------------------------------------ all at once

def build_silver(raw, now, current: dict[str, DataFrame] | None = None,
                 translation: DataFrame | None = None) -> dict[str, DataFrame]:
    """All eight silver tables from a raw change reader.

    ``raw(table)`` returns the change rows of a raw table; ``translation`` is
    the whole translation table (default: ``raw('raw_translation')``);
    ``current`` maps table names to stored snapshots.
    """
    current = current or {}
    translation = raw("raw_translation") if translation is None else translation
    return {
        "geolocation": silver_geolocation(raw("raw_geolocation"), current.get("geolocation"), now),
        "customers": silver_customers(raw("raw_customers"), current.get("customers"), now),
        "sellers": silver_sellers(raw("raw_sellers"), current.get("sellers"), now),
        "products": silver_products(raw("raw_products"), translation, current.get("products"), now),
        "orders": silver_orders(raw("raw_orders"), current.get("orders"), now),
        "order_items": silver_order_items(raw("raw_order_items"), current.get("order_items"), now),
        "payments": silver_payments(raw("raw_payments"), current.get("payments"), now),
        "reviews": silver_reviews(raw("raw_reviews"), current.get("reviews"), now),
    }
