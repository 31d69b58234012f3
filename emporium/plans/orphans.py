"""Rows whose parent is missing, followed through the daily loads.

A stored row is an orphan while its foreign key names no stored parent.  It
stops being one when the parent arrives in a later load, or when a later load
changes the key.  Each of these moments is an event on one load date, so the
backlog of every date is a running sum, and no run has to be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import normalize_id
from emporium.operators import union_all
from emporium.plans import silver as S
from emporium.plans.incremental import load_day
from emporium.plans.quality import REFERENTIAL_RELATIONS
from emporium.sources.contracts import SILVER_KEYS

FEEDS_READ = ("raw_customers", "raw_sellers", "raw_products", "raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def _versions(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Per child table the row that each day's load leaves for a key; later loads never change an order's customer."""
    def daily(prepare, winners, table: str) -> DataFrame:
        return winners(prepare(raw(table)).withColumn("day", load_day()), by=["day"])

    orders = daily(S.prepare_orders, S.winners_orders, "raw_orders")
    return {
        "orders": orders.groupBy("order_id").agg(F.min(F.struct("day", "customer_id")).alias("first")).select("order_id", "first.*"),
        "order_items": daily(S.prepare_order_items, S.winners_order_items, "raw_order_items"),
        "payments": daily(S.prepare_payments, S.winners_payments, "raw_payments"),
        "reviews": daily(S.prepare_reviews, S.winners_reviews, "raw_reviews"),
    }


def _arrivals(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Per parent table the day from which each key is stored."""
    products = raw("raw_products").where(F.col("product_id").isNotNull()).select(normalize_id("product_id").alias("product_id"), "loaded_at")
    parents = {"customers": S.prepare_customers(raw("raw_customers")), "sellers": S.prepare_sellers(raw("raw_sellers")),
               "products": products, "orders": S.prepare_orders(raw("raw_orders"))}
    return {table: rows.groupBy(F.col(SILVER_KEYS[table][0]).alias("parent")).agg(F.min(load_day()).alias("arrived"))
            for table, rows in parents.items()}


def orphan_events(versions: DataFrame, arrivals: DataFrame, keys: tuple[str, ...], foreign_key: str) -> DataFrame:
    """Per day, how many rows became orphans (``new``) and how many stopped being one (``healed``).

    ``versions`` has one row per key and ``day`` of a load, ``arrivals`` the day each ``parent`` ``arrived``.
    A null foreign key has no parent.  A row that goes from one missing parent to another counts as neither.
    """
    by_day = Window.partitionBy(*keys).orderBy("day")
    rows = versions.select(*keys, "day", F.col(foreign_key).alias("__parent")).join(
        arrivals, F.col("__parent") == F.col("parent"), "left").withColumns({
            "since": F.lag("day").over(by_day), "until": F.lead("day").over(by_day), "arrived_before": F.lag("arrived").over(by_day)})
    # the parent of a row's former key may arrive on the very day the key changes: until then the row was an orphan
    before = F.col("since").isNotNull() & (F.col("arrived_before").isNull() | (F.col("arrived_before") >= F.col("day")))
    after = F.col("arrived").isNull() | (F.col("arrived") > F.col("day"))
    parent_came = after & F.col("arrived").isNotNull() & (F.col("until").isNull() | (F.col("arrived") < F.col("until")))

    def event(when, day: str, new: int, healed: int):
        return F.when(when, F.struct(F.col(day).alias("day"), F.lit(new).alias("new"), F.lit(healed).alias("healed")))

    events = F.array_compact(F.array(event(after & ~before, "day", 1, 0), event(before & ~after, "day", 0, 1),
                                     event(parent_came, "arrived", 0, 1)))
    return rows.select(F.inline(events)).groupBy("day").agg(F.sum("new").alias("new"), F.sum("healed").alias("healed"))


def orphan_backlog(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Per load date and relation, the orphans after that day's silver run, the new ones and the healed ones.

    Every calendar date on which any of the tables was loaded has a row per relation, zeros included.
    """
    versions, arrivals = _versions(raw), _arrivals(raw)
    events = union_all([
        orphan_events(versions[child], arrivals[parent], SILVER_KEYS[child], foreign_key).select(
            F.lit(source).alias("source_table"), F.lit(target).alias("target_table"), "day", "new", "healed")
        for source, child, foreign_key, target, parent, _ in REFERENTIAL_RELATIONS])
    days = reduce(DataFrame.union, [raw(table).select(load_day().alias("day")).distinct() for table in FEEDS_READ]).distinct()
    relations = F.array(*[F.struct(F.lit(r[0]).alias("source_table"), F.lit(r[3]).alias("target_table")) for r in REFERENTIAL_RELATIONS])
    filled = days.select("day", F.inline(relations)).join(events, ["source_table", "target_table", "day"], "left").fillna(0, ["new", "healed"])
    # one row per date and relation is left, whatever the number of orphans
    so_far = Window.partitionBy("source_table", "target_table").orderBy("day")
    return filled.select(F.date_from_unix_date("day").alias("load_date"), "source_table", "target_table",
                         F.sum(F.col("new") - F.col("healed")).over(so_far).alias("orphan_rows"),
                         F.col("new").alias("new_orphans"), F.col("healed").alias("healed_rows"))
