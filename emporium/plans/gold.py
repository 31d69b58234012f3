"""Gold star schema: five dimensions and three facts over silver tables.

Dimensions carry MD5 surrogate keys; facts fall back to the key of 'UNKNOWN'
for an unmatched customer, seller or product and to 19000101 for an unknown
date.  Joins are equi-joins whose strategy Spark picks from sizes: geography
is bounded by the number of zip prefixes and is broadcast once AQE measures
it; customers and products grow with orders and are shuffle-joined, with
AQE splitting partitions of hot sellers or products.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import (
    UNASSIGNED,
    UNKNOWN,
    UNKNOWN_KEY,
    composite_key,
    date_key,
    day_of_week,
    days_between,
    haversine_km,
    is_weekend,
    late_flag,
    month_name,
    surrogate_key,
    volume,
)
from emporium.operators import generate_days, with_unknown_member

DEFAULT_CALENDAR_START = _dt.date(2016, 1, 1)
DEFAULT_CALENDAR_DAYS = 1200
DEFAULT_AS_OF = _dt.datetime(2018, 11, 1)


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Hashed zip key and centroid per silver zip, plus an UNKNOWN member at (0, 0)."""
    dim = geolocation.select(
        surrogate_key("zip_code_prefix").alias("geography_key"),
        "zip_code_prefix", "latitude", "longitude", "city", "state",
    )
    return with_unknown_member(dim, {
        "geography_key": UNKNOWN_KEY, "zip_code_prefix": UNKNOWN, "latitude": 0.0, "longitude": 0.0,
        "city": UNKNOWN, "state": UNKNOWN,
    })


def _geography_keys(geolocation: DataFrame) -> DataFrame:
    return geolocation.select(F.col("zip_code_prefix").alias("__zip"),
                              surrogate_key("zip_code_prefix").alias("__geo_key"))


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Hashed key, checkout id, person id and geography key (exact zip match, else UNKNOWN)."""
    joined = customers.join(_geography_keys(geolocation), customers["zip_code_prefix"] == F.col("__zip"), "left")
    return joined.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "customer_unique_id",
        F.coalesce("__geo_key", F.lit(UNKNOWN_KEY)).alias("geography_key"),
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Hashed key, seller id and geography key (exact zip match, else UNKNOWN)."""
    joined = sellers.join(_geography_keys(geolocation), sellers["zip_code_prefix"] == F.col("__zip"), "left")
    return joined.select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id",
        F.coalesce("__geo_key", F.lit(UNKNOWN_KEY)).alias("geography_key"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Hashed key, category, sizes and volume, plus an UNKNOWN / UNASSIGNED member of zeros."""
    dim = products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id", "category_name_english",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        volume("product_length_cm", "product_height_cm", "product_width_cm").alias("product_volume_cm3"),
    )
    return with_unknown_member(dim, {
        "product_key": UNKNOWN_KEY, "product_id": UNKNOWN, "category_name_english": UNASSIGNED,
        "product_weight_g": 0, "product_length_cm": 0, "product_height_cm": 0, "product_width_cm": 0,
        "product_volume_cm3": 0,
    })


def dim_date(spark: SparkSession, start=DEFAULT_CALENDAR_START, days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` consecutive dates from ``start``."""
    d = F.col("full_date")
    return generate_days(spark, start, days).select(
        date_key(d, default=None).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        month_name(d).alias("month_name"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


FACT_ORDER_ITEM_COLUMNS = (
    "order_item_key", "order_id", "order_item_id", "customer_key", "seller_key", "product_key",
    "purchase_date_key", "approved_date_key", "delivered_carrier_date_key", "estimated_delivery_date_key",
    "delivered_date_key", "price", "freight_value", "delivery_days_actual", "delivery_days_estimated", "is_late",
    "avg_distance_km",
)


# Columns of the item facts that need more than items and orders, by what they need.
LOCATION_COLUMNS = {"customer_geo_known", "seller_geo_known", "avg_distance_km"}
CUSTOMER_COLUMNS = {"customer_key", "customer_unique_id", "customer_state", "customer_present"}
SELLER_COLUMNS = {"seller_key", "seller_state", "seller_present"}
PRODUCT_COLUMNS = {"product_key", "category_name_english"}


def _located(people: DataFrame, geolocation: DataFrame | None, side: str, **columns: str) -> DataFrame:
    """Customers or sellers under prefixed names, with the centroid of their zip if ``geolocation`` is given."""
    own = people.select(F.col("zip_code_prefix").alias(f"__{side}_zip"), *[F.col(c).alias(name) for name, c in columns.items()])
    if geolocation is None:
        return own.drop(f"__{side}_zip")
    geo = geolocation.select(F.col("zip_code_prefix").alias("__zip"), F.col("latitude").alias(f"__{side}_lat"),
                             F.col("longitude").alias(f"__{side}_lng"))
    return own.join(geo, F.col(f"__{side}_zip") == F.col("__zip"), "left").drop("__zip", f"__{side}_zip")


def order_item_facts(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                     products: DataFrame, geolocation: DataFrame, as_of=DEFAULT_AS_OF,
                     columns: Collection[str] | None = None) -> DataFrame:
    """The item fact plus the descriptive columns analytics group by, or only the ``columns`` asked for.

    Besides the fact columns there are the customer's ids and state, the
    seller's state, the product category ('UNASSIGNED' when the product is
    absent), whether customer and seller are present, and whether their zip
    has a centroid.  Spark cannot know that these left joins never repeat a row,
    so it keeps them even if unused; only tables that ``columns`` need are joined.
    """
    def needs(group: set[str]) -> bool:
        return columns is None or not group.isdisjoint(columns)

    geo = geolocation if needs(LOCATION_COLUMNS) else None
    fact = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    if needs(PRODUCT_COLUMNS):
        prod = products.select(F.col("product_id").alias("__prod_id"), F.col("category_name_english").alias("__category"))
        fact = fact.join(prod, F.col("product_id") == F.col("__prod_id"), "left")
    if needs(SELLER_COLUMNS | LOCATION_COLUMNS):
        sell = _located(sellers, geo, "sell", __sell_id="seller_id", seller_state="state")
        fact = fact.join(sell, F.col("seller_id") == F.col("__sell_id"), "left")
    ords = orders.filter(F.col("is_chronologically_valid")).select(
        F.col("order_id").alias("__order_id"), "customer_id", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    if needs(CUSTOMER_COLUMNS | LOCATION_COLUMNS):
        cust = _located(customers, geo, "cust", __cust_id="customer_id", customer_unique_id="customer_unique_id",
                        customer_state="state")
        ords = ords.join(cust, F.col("customer_id") == F.col("__cust_id"), "left")
    fact = fact.join(ords, F.col("order_id") == F.col("__order_id"), "inner")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    customer_present = F.col("__cust_id").isNotNull()
    seller_present = F.col("__sell_id").isNotNull()

    def place(side: str) -> list[Column]:
        """Coordinates of a present customer or seller; an unknown zip lies at (0, 0)."""
        present = F.col(f"__{side}_id").isNotNull()
        return [F.when(present, F.coalesce(f"__{side}_{c}", F.lit(0.0))) for c in ("lat", "lng")]

    known = {
        "order_item_key": composite_key("order_id", "order_item_id"),
        "order_id": F.col("order_id"), "order_item_id": F.col("order_item_id"),
        "customer_key": F.when(customer_present, surrogate_key("customer_id")).otherwise(F.lit(UNKNOWN_KEY)),
        "seller_key": F.when(seller_present, surrogate_key("seller_id")).otherwise(F.lit(UNKNOWN_KEY)),
        "product_key": F.when(F.col("__prod_id").isNotNull(), surrogate_key("product_id")).otherwise(F.lit(UNKNOWN_KEY)),
        "purchase_date_key": date_key(purchase),
        "approved_date_key": date_key("order_approved_at"),
        "delivered_carrier_date_key": date_key("order_delivered_carrier_date"),
        "estimated_delivery_date_key": date_key(estimated),
        "delivered_date_key": date_key(delivered),
        "price": F.col("price"), "freight_value": F.col("freight_value"),
        "delivery_days_actual": days_between(purchase, delivered),
        "delivery_days_estimated": days_between(purchase, estimated),
        "is_late": late_flag("order_status", delivered, estimated, as_of),
        "avg_distance_km": F.coalesce(haversine_km(*place("sell"), *place("cust")), F.lit(0.0)),
        # descriptive columns for analytics
        **{c: F.col(c) for c in ("product_id", "seller_id", "customer_id", "order_status", "order_purchase_timestamp",
                                 "customer_unique_id", "customer_state", "seller_state")},
        "customer_present": customer_present, "seller_present": seller_present,
        "customer_geo_known": F.col("__cust_lat").isNotNull(), "seller_geo_known": F.col("__sell_lat").isNotNull(),
        "category_name_english": F.coalesce("__category", F.lit(UNASSIGNED)),
    }
    return fact.select(*[known[c].alias(c) for c in (known if columns is None else columns)])


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                     products: DataFrame, geolocation: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Item-grain fact: keys, date keys, money, day counts, late flag and distance.

    Items without a valid order drop out through the inner join.  Customer and
    seller locations come from the geography centroid of their zip, (0, 0) for
    an unknown zip; the distance is 0.0 when the customer or seller is missing.
    """
    return order_item_facts(items, orders, customers, sellers, products, geolocation, as_of).select(
        *FACT_ORDER_ITEM_COLUMNS)


def fact_payments(payments: DataFrame) -> DataFrame:
    """One row per silver payment; payments of rejected or unknown orders stay."""
    return payments.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                           "payment_value")


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """One row per silver review and order, with the creation date key."""
    return reviews.select("review_id", "order_id", "review_score",
                          date_key("review_creation_date").alias("review_date_key"))


GOLD_MODELS = ("dim_geography", "dim_customer", "dim_seller", "dim_product", "dim_date",
               "fact_order_items", "fact_payments", "fact_reviews")


def build_gold(spark: SparkSession, silver: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
               calendar_start=DEFAULT_CALENDAR_START, calendar_days: int = DEFAULT_CALENDAR_DAYS
               ) -> dict[str, DataFrame]:
    """All eight gold models from silver tables."""
    return {
        "dim_geography": dim_geography(silver["geolocation"]),
        "dim_customer": dim_customer(silver["customers"], silver["geolocation"]),
        "dim_seller": dim_seller(silver["sellers"], silver["geolocation"]),
        "dim_product": dim_product(silver["products"]),
        "dim_date": dim_date(spark, calendar_start, calendar_days),
        "fact_order_items": fact_order_items(silver["order_items"], silver["orders"], silver["customers"],
                                             silver["sellers"], silver["products"], silver["geolocation"],
                                             as_of),
        "fact_payments": fact_payments(silver["payments"]),
        "fact_reviews": fact_reviews(silver["reviews"]),
    }


def register_views(models: dict[str, DataFrame]) -> None:
    """Name each model as a temporary view so SQL and BI tools can query it."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its number of rows, as a single lazy query."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("model"), "row_count") for name, df in models.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
