"""How far silver tables kept by daily merges are from a rebuild over all raw rows.

A merge only replaces the keys of its own day, and orders keep most columns of
their first load, so stored rows can differ from what a rebuild would give.
Both states of a key are aggregates over the key's own rows: the rebuild takes
the greatest row, the daily merges the greatest row of the latest (or first)
day.  One aggregation per table therefore yields both, whatever the number of
days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import clean_text
from emporium.operators import union_all
from emporium.plans import silver as S
from emporium.plans.incremental import ORDER_STATIC_COLUMNS, load_day
from emporium.sources.contracts import SILVER_KEYS

# Coordinates are averages, whose last digits depend on the order of the rows.
SAME_DEGREES = 1e-9


def translations_by_day(translation: DataFrame) -> DataFrame:
    """The English name of each category as known from day ``since`` to before day ``until`` (null: until now)."""
    named = translation.where(F.col("product_category_name").isNotNull()).select(
        clean_text("product_category_name").alias("category"),
        clean_text("product_category_name_english").alias("name"), load_day().alias("since"))
    by_day = Window.partitionBy("category").orderBy("since")
    known = named.groupBy("category", "since").agg(F.max("name").alias("name")).withColumn("name", F.max("name").over(by_day))
    changed = known.withColumn("before", F.lag("name").over(by_day)).where(~F.col("name").eqNullSafe(F.col("before")))
    return changed.select("category", F.col("name").alias("name_then"), "since", F.lead("since").over(by_day).alias("until"))


def _products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Prepared products with today's category and, in ``then``, the one known on the day of their load."""
    rows = S.prepare_products(raw, S.category_lookup(translation)).withColumn("day", load_day())
    known = ((F.col("__category_key") == F.col("category")) & (F.col("day") >= F.col("since"))
             & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    return rows.join(translations_by_day(translation), known, "left").withColumn(
        "then", F.coalesce("name_then", F.lit(S.UNASSIGNED)))


def _states(rows: DataFrame, table: str, leading: list[str], first: tuple[str, ...] = (),
            then: dict[str, str] | None = None) -> DataFrame:
    """Per key the columns of the rebuilt row in ``rebuilt`` and of the merged row in ``kept``.

    ``leading`` orders the rows of a key before their payload does.  The columns
    ``first`` stay as the first day had them; ``then`` names the columns that
    hold another value on the day of the load.
    """
    payload = [c for c in S.payload_columns(table) if c not in SILVER_KEYS[table]]
    then = then or {}

    def greatest(source: dict[str, str], *days: Column) -> Column:
        order = [*days, *[F.col(source.get(c, c)) for c in [*leading, *payload]]]
        return F.max(F.struct(*[c.alias(f"__order{i}") for i, c in enumerate(order)],
                              *[F.col(source.get(c, c)).alias(c) for c in payload]))

    found = rows.groupBy(*SILVER_KEYS[table]).agg(
        greatest({}).alias("rebuilt"), greatest(then, F.col("day")).alias("last"),
        *([greatest(then, -F.col("day")).alias("first")] if first else []))
    kept = F.struct(*[F.col("first" if c in first else "last")[c].alias(c) for c in payload])
    return found.select("rebuilt", kept.alias("kept"))


def _geolocation(raw: DataFrame) -> DataFrame:
    """Both states of each zip: the centroid of all its points, and that of its latest day's."""
    values = ("latitude", "longitude", "city", "state")
    points = S.prepare_geolocation(raw).withColumn("day", load_day())
    latest = S.winners_geolocation(points, by=["day"]).groupBy("zip_code_prefix").agg(
        F.max(F.struct("day", *values)).alias("kept"))
    rebuilt = S.winners_geolocation(points).select("zip_code_prefix", F.struct(*values).alias("rebuilt"))
    return rebuilt.join(latest, "zip_code_prefix")


def _differences(states: DataFrame, table: str) -> DataFrame:
    """One row per column: how many keys the table has, and in how many the two states differ."""
    def differs(column: str) -> Column:
        kept, rebuilt = F.col("kept")[column], F.col("rebuilt")[column]
        if column in ("latitude", "longitude"):
            return F.coalesce(F.abs(kept - rebuilt) > SAME_DEGREES, ~kept.eqNullSafe(rebuilt))
        return ~kept.eqNullSafe(rebuilt)

    columns = [c for c in S.payload_columns(table) if c not in SILVER_KEYS[table]]
    counts = states.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(differs(c)).alias(c) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), "row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("differing_rows")) for c in columns]))).select(
        "table_name", "column_name", "row_count", "differing_rows")


def silver_drift(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Per silver table and column, the keys whose daily merged value is not what a rebuild would give.

    The merged state is that after one silver run per calendar date of
    ``loaded_at``; each run translates its products with the names loaded until
    then, and stored products keep theirs.
    """
    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", load_day())

    states = {
        "geolocation": _geolocation(raw("raw_geolocation")),
        "customers": _states(dated(S.prepare_customers(raw("raw_customers"))), "customers", ["loaded_at"]),
        "sellers": _states(dated(S.prepare_sellers(raw("raw_sellers"))), "sellers", ["loaded_at"]),
        "products": _states(_products(raw("raw_products"), raw("raw_translation")), "products", ["loaded_at"],
                            then={"category_name_english": "then"}),
        "orders": _states(dated(S.prepare_orders(raw("raw_orders"))), "orders", ["order_purchase_timestamp", "loaded_at"],
                          first=ORDER_STATIC_COLUMNS),
        "order_items": _states(dated(S.prepare_order_items(raw("raw_order_items"))), "order_items", ["loaded_at"]),
        "payments": _states(dated(S.prepare_payments(raw("raw_payments"))), "payments", ["loaded_at"]),
        "reviews": _states(dated(S.prepare_reviews(raw("raw_reviews"))), "reviews",
                           ["loaded_at", "review_answer_timestamp", "review_creation_date", "review_score"]),
    }
    return union_all([_differences(both, table) for table, both in states.items()])
