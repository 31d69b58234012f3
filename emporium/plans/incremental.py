"""Silver state after a sequence of loads, each applied as its own silver run.

Upserts act key by key, so applying loads one after another equals a fold
over each key's own loads: for whole-row entities the winner of the key's
latest load stands; a geolocation zip keeps the centroid of its latest load;
an order keeps the columns of its first load's winner and takes status and
delivery time from its latest load's winner.  These folds are plain
aggregations (``max`` over structs led by the load date), so a history of
any length is processed in one distributed pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import as_timestamp
from emporium.plans import silver as S
from emporium.session import utc_now

ORDER_STATIC_COLUMNS = ("customer_id", "order_purchase_timestamp", "order_approved_at",
                        "order_delivered_carrier_date", "order_estimated_delivery_date")


def load_day(c="loaded_at"):
    """Day number of a load (days since 1970-01-01), the unit of one load."""
    return F.datediff(F.to_date(F.col(c)), F.lit("1970-01-01").cast("date"))


def _numbered(prepare: Callable[..., DataFrame], raw: DataFrame, load: str | None) -> DataFrame:
    if load is None:
        return prepare(raw).withColumn("day", load_day())
    return prepare(raw, keep=(load,)).withColumnRenamed(load, "day")


def order_fold(raw_orders: DataFrame, load: str | None = None) -> DataFrame:
    """Per order: the first and the latest load's winner, with their load numbers (``day``).

    ``load`` is the column that numbers the loads; by default each calendar date is one.

    Returns ``order_id``, ``first`` (struct: ``day`` and the winner's silver
    columns) and ``last`` (same shape).  Within one load the winner follows
    the silver ordering (latest purchase, then latest load time, then the
    greatest payload).
    """
    prepared = _numbered(S.prepare_orders, raw_orders, load)
    payload = [c for c in S.payload_columns("orders") if c != "order_id"]
    ordering = ["order_purchase_timestamp", "loaded_at"] + payload
    inner = [F.col(c).alias(f"__o{i}") for i, c in enumerate(ordering)] + [F.col(c) for c in payload]
    earliest_first = F.struct((-F.col("day")).alias("__neg_day"), F.col("day"), *inner)
    latest_first = F.struct(F.col("day").alias("__pos_day"), F.col("day"), *inner)
    folded = prepared.groupBy("order_id").agg(
        F.max(earliest_first).alias("__first"), F.max(latest_first).alias("__last"))
    pick = ["day"] + payload
    return folded.select(
        "order_id",
        F.struct(*[F.col("__first")[c].alias(c) for c in pick]).alias("first"),
        F.struct(*[F.col("__last")[c].alias(c) for c in pick]).alias("last"),
    )


def orders_from_fold(fold: DataFrame, now=None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current order rows: static columns from the first load, status and delivery from the latest."""
    static = {c: F.col("first")[c] for c in ORDER_STATIC_COLUMNS}
    updated = {c: F.col("last")[c] for c in S.ORDER_UPDATE_COLUMNS}
    exprs = {"order_id": F.col("order_id"), **static, **updated,
             "is_chronologically_valid": F.lit(True)}
    if now is not None:
        exprs["processed_at"] = as_timestamp(now)
    names = list(columns) if columns is not None else [f.name for f in S.SILVER_SCHEMAS["orders"].fields
                                                       if f.name in exprs]
    return fold.select(*[exprs[c].alias(c) for c in names])


def orders_by_load(raw_orders: DataFrame, now=None) -> DataFrame:
    """Silver orders after one silver run per calendar date of ``loaded_at``."""
    return orders_from_fold(order_fold(raw_orders), now)


def geolocation_by_load(raw_geolocation: DataFrame, now, load: str | None = None) -> DataFrame:
    """Silver geolocation after one run per load: each zip keeps its latest load's centroid."""
    prepared = _numbered(S.prepare_geolocation, raw_geolocation, load)
    per_load = S.winners_geolocation(prepared, by=["day"])
    latest = per_load.groupBy("zip_code_prefix").agg(
        F.max(F.struct("day", "latitude", "longitude", "city", "state")).alias("__w"))
    return latest.select("zip_code_prefix", *[F.col("__w")[c].alias(c) for c in
                                              ("latitude", "longitude", "city", "state")],
                         as_timestamp(now).alias("processed_at"))


def two_run_orders(raw_orders: DataFrame, split_at=_dt.datetime(2018, 6, 1), first_now=None,
                   second_now=None) -> DataFrame:
    """Silver orders after two runs: rows loaded before ``split_at``, then the rest."""
    split = as_timestamp(split_at)
    first_now = first_now or utc_now()
    second_now = second_now or utc_now()
    first = S.silver_orders(raw_orders.filter(F.col("loaded_at") < split), None, first_now)
    return S.silver_orders(raw_orders.filter(F.col("loaded_at") >= split), first, second_now)
