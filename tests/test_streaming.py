"""Streaming jobs fed in steps with restarts give the same result as the batch definitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emporium.plans import incremental as I
from emporium.streaming import jobs as J


def feed_in_steps(spark, data_root, table, source, steps=3):
    """Cut a raw table of the odd sample by load time and append the slices to ``source`` one by one."""
    df = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    days = sorted(r[0] for r in df.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    cuts = [days[len(days) * i // steps] for i in range(1, steps)]
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.to_date("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.to_date("loaded_at") < F.lit(hi))
        df.filter(cond).coalesce(1).write.mode("append").parquet(source)
        yield


def test_order_status_stream_equals_one_run_per_load(spark, data_root, scratch):
    source = os.path.join(scratch, "orders")
    table = None
    for _ in feed_in_steps(spark, data_root, "raw_orders", source):
        table = J.stream_order_status(spark, source, os.path.join(scratch, "ck"), os.path.join(scratch, "state"))
    got = {r["order_id"]: tuple(r) for r in J.order_status_view(table).collect()}
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_orders.parquet"))
    want = {r["order_id"]: tuple(r) for r in I.orders_from_fold(I.order_fold(raw),
                                                                 columns=J.ORDER_STATUS_COLUMNS).collect()}
    assert got == want


def test_hourly_purchases_count_each_pair_once(spark, data_root, scratch):
    source = os.path.join(scratch, "orders")
    table = None
    for _ in feed_in_steps(spark, data_root, "raw_orders", source):
        table = J.stream_hourly_purchases(spark, source, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_orders.parquet"))
    pairs = J._purchase_pairs(raw).distinct()
    want = {r[0]: r[1] for r in pairs.groupBy(F.date_trunc("hour", "purchase").cast("timestamp_ntz")).count().collect()}
    got = {r["window_start"]: r["orders"] for r in table.read().collect()}
    assert got == want


def test_watermarked_purchases_never_exceed_exact_counts(spark, data_root, scratch):
    source = os.path.join(scratch, "orders")
    table = None
    for _ in feed_in_steps(spark, data_root, "raw_orders", source):
        table = J.stream_watermarked_purchases(spark, source, os.path.join(scratch, "ck"),
                                               os.path.join(scratch, "out"), lateness="24 hours")
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_orders.parquet"))
    exact = {r[0]: r[1] for r in J._purchase_pairs(raw).distinct().groupBy(
        F.date_trunc("hour", "purchase").cast("timestamp_ntz")).count().collect()}
    got = table.read().collect()
    assert len({r["window_start"] for r in got}) == len(got)  # each hour emitted once
    assert all(r["orders"] <= exact[r["window_start"]] for r in got)
