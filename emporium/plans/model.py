"""The marketplace model over one raw source: silver and gold as lazy DataFrames.

``Marketplace`` builds every silver table from a raw reader as a first run
into empty tables, and the gold models on top.  Frames are built once per
instance, so a query that uses the same table twice shares one subplan and
Spark can reuse its exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import gold as G
from emporium.plans import silver as S
from emporium.session import utc_now
from emporium.sources.raw import RawReader, parquet_folder


class Marketplace:
    """Silver and gold models from a raw source, with one run clock.

    ``raw`` is a folder of ``<table>.parquet`` raw tables or a reader
    function; ``now`` stamps ``processed_at`` (default: current UTC time);
    ``as_of`` is the reference time of the late flag.
    """

    def __init__(self, spark: SparkSession, raw: str | RawReader, now=None, as_of=G.DEFAULT_AS_OF):
        self.spark = spark
        self.read_raw: RawReader = parquet_folder(spark, raw) if isinstance(raw, str) else raw
        self.now = now or utc_now()
        self.as_of = as_of
        self._raw_cache: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw_cache:
            self._raw_cache[table] = self.read_raw(table)
        return self._raw_cache[table]

    # ---------------------------------------------------------- silver
    @cached_property
    def category_lookup(self) -> DataFrame:
        return S.category_lookup(self.raw("raw_translation"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return S.silver_geolocation(self.raw("raw_geolocation"), None, self.now)

    @cached_property
    def customers(self) -> DataFrame:
        return S.silver_customers(self.raw("raw_customers"), None, self.now)

    @cached_property
    def sellers(self) -> DataFrame:
        return S.silver_sellers(self.raw("raw_sellers"), None, self.now)

    @cached_property
    def products_keyed(self) -> DataFrame:
        """Winning product rows with their cleaned raw category (``__category_key``)."""
        prepared = S.prepare_products(self.raw("raw_products"), self.category_lookup)
        return S.winners_products(prepared, keep_category_key=True)

    @cached_property
    def products(self) -> DataFrame:
        return S._publish(self.products_keyed.drop("__category_key"), "products", None, self.now)

    @cached_property
    def orders(self) -> DataFrame:
        return S.silver_orders(self.raw("raw_orders"), None, self.now)

    @cached_property
    def order_items(self) -> DataFrame:
        return S.silver_order_items(self.raw("raw_order_items"), None, self.now)

    @cached_property
    def payments(self) -> DataFrame:
        return S.silver_payments(self.raw("raw_payments"), None, self.now)

    @cached_property
    def reviews(self) -> DataFrame:
        return S.silver_reviews(self.raw("raw_reviews"), None, self.now)

    def unchecked(self) -> dict[str, DataFrame]:
        """The rows each silver model would publish, before the width check."""
        return {
            "geolocation": S.winners_geolocation(S.prepare_geolocation(self.raw("raw_geolocation"))),
            "customers": S.winners_customers(S.prepare_customers(self.raw("raw_customers"))),
            "sellers": S.winners_sellers(S.prepare_sellers(self.raw("raw_sellers"))),
            "products": self.products_keyed,
            "orders": S.winners_orders(S.prepare_orders(self.raw("raw_orders"))),
            "order_items": S.winners_order_items(S.prepare_order_items(self.raw("raw_order_items"))),
            "payments": S.winners_payments(S.prepare_payments(self.raw("raw_payments"))),
            "reviews": S.winners_reviews(S.prepare_reviews(self.raw("raw_reviews"))),
        }

    def silver(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in
                ("geolocation", "customers", "sellers", "products", "orders", "order_items", "payments", "reviews")}

    # ------------------------------------------------------------ gold
    @cached_property
    def dim_geography(self) -> DataFrame:
        return G.dim_geography(self.geolocation)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return G.dim_customer(self.customers, self.geolocation)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return G.dim_seller(self.sellers, self.geolocation)

    @cached_property
    def dim_product(self) -> DataFrame:
        return G.dim_product(self.products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.spark)

    @cached_property
    def item_facts(self) -> DataFrame:
        """The item fact with descriptive columns (category, states, presence flags)."""
        return G.order_item_facts(self.order_items, self.orders, self.customers, self.sellers, self.products,
                                  self.geolocation, self.as_of)

    def item_columns(self, *columns: str) -> DataFrame:
        """Only some columns of the item fact, from only the tables they need."""
        return G.order_item_facts(self.order_items, self.orders, self.customers, self.sellers, self.products,
                                  self.geolocation, self.as_of, columns)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.item_facts.select(*G.FACT_ORDER_ITEM_COLUMNS)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return G.fact_payments(self.payments)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return G.fact_reviews(self.reviews)

    def gold(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in G.GOLD_MODELS}
