"""Deliveries that need action, and delivery dates that can be kept."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import as_timestamp, days_between, try_timestamp
from emporium.plans import silver as S

# Statuses of orders that nobody waits for.
CLOSED_STATUSES = ("CANCELED", "UNAVAILABLE")
PROMISE_CUTOFF = _dt.datetime(2018, 5, 1)


def overdue_orders(orders: DataFrame, items: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Undelivered orders whose estimate lies before ``as_of``, with their last stage, waiting time and value.

    The last stage is the latest step in the order of fulfilment whose time is known.
    """
    as_of = as_timestamp(as_of)
    stages = (("carrier", "order_delivered_carrier_date"), ("approval", "order_approved_at"), ("purchase", "order_purchase_timestamp"))
    stage = F.coalesce(*[F.when(F.col(time).isNotNull(), F.struct(F.lit(name).alias("name"), F.col(time).alias("at")))
                         for name, time in stages])
    late = orders.where(
        F.col("order_delivered_customer_date").isNull() & (F.col("order_estimated_delivery_date") < as_of)
        & ~F.coalesce(F.col("order_status").isin(*CLOSED_STATUSES), F.lit(False))).withColumn("stage", stage)
    value = F.coalesce(F.col("price").cast("decimal(20,2)"), F.lit(0)) + F.coalesce(F.col("freight_value").cast("decimal(20,2)"), F.lit(0))
    totals = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum(value).alias("value"))
    return late.join(totals, "order_id", "left").select(
        "order_id", F.col("stage.name").alias("last_stage"), F.col("stage.at").alias("stage_at"),
        days_between("stage.at", as_of).cast("bigint").alias("waiting_days"),
        days_between("order_estimated_delivery_date", as_of).cast("bigint").alias("overdue_days"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("value", F.lit(0)).cast("decimal(20,2)").alias("order_value"))


def handover_delays(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered items, those that reached the carrier after their limit, those delivered late, and both."""
    limit = try_timestamp("shipping_limit_date").alias("shipping_limit")
    items = S.winners_order_items(S.prepare_order_items(raw_items, [limit]), extra=["shipping_limit"]).where(
        "shipping_limit IS NOT NULL AND seller_id IS NOT NULL").select("order_id", "seller_id", "shipping_limit")
    times = ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = orders.select("order_id", *times).dropna()
    missed = F.col(times[0]) > F.col("shipping_limit")
    late = F.col(times[1]) > F.col(times[2])
    per_seller = items.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(missed).alias("missed_items"), F.count_if(late).alias("late_items"),
        F.count_if(missed & late).alias("late_missed_items"))
    return per_seller.withColumn("missed_share_of_late", F.when(
        F.col("late_items") > 0, F.col("late_missed_items").cast("double") / F.col("late_items")))


def delivery_promise(orders: DataFrame, item_places: DataFrame, cutoff: _dt.datetime = PROMISE_CUTOFF,
                     kept: float = 0.9, settling_days: int = 60, default_days: int = 30) -> DataFrame:
    """Days from purchase within which a share ``kept`` of similar orders arrives, for orders since ``cutoff``.

    Delivery time grows with distance, so a line is fitted to the orders delivered before ``cutoff``
    and raised by the margin that ``kept`` of them stay below.  Orders whose distance is unknown get a
    constant of their own.  Of the orders bought in the last ``settling_days`` before ``cutoff`` only
    the fast ones have arrived, so those are not learnt from.  Without anything to learn from, the
    promise is ``default_days``.
    """
    known = F.col("customer_geo_known") & F.col("seller_geo_known")
    distances = item_places.groupBy("order_id").agg(F.max(F.when(known, F.col("avg_distance_km"))).alias("km"))
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    rows = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date").join(
        distances, "order_id", "left").withColumns({"placed": F.col("km").isNotNull(), "days": days_between(purchase, delivered)})
    past = rows.where((delivered < as_timestamp(cutoff)) & (purchase < as_timestamp(cutoff - _dt.timedelta(days=settling_days))))

    lines = past.groupBy("placed").agg(F.regr_slope("days", "km").alias("slope"), F.regr_intercept("days", "km").alias("start"),
                                       F.avg("days").alias("mean"))
    expected = F.coalesce(F.col("start") + F.col("slope") * F.col("km"), F.col("mean"))
    # one row for each of the two kinds of orders
    margins = past.join(F.broadcast(lines), "placed").groupBy("placed", "slope", "start", "mean").agg(
        F.percentile_approx(F.col("days") - expected, kept, 10_000).alias("margin"))
    new = rows.where(purchase >= as_timestamp(cutoff)).join(F.broadcast(margins), "placed", "left")
    # whole days up to a bound are as many as up to the next lower whole number
    promise = F.coalesce(F.floor(expected + F.col("margin")), F.lit(default_days))
    return new.select("order_id", F.greatest(promise, F.lit(0)).cast("bigint").alias("promised_days"))
