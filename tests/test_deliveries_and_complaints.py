"""Late rates, overdue orders, handovers, promises and complaints with results worked out by hand, on made-up rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium import catalog
from emporium.plans import analytics as A
from emporium.plans import complaints
from emporium.plans import deliveries as D
from emporium.plans.model import Marketplace
from emporium.sources.contracts import FEED_BY_TABLE
from test_golden_fixture import AS_OF, raw


def raw_rows(spark, table: str, rows: list[tuple]):
    contract = FEED_BY_TABLE[table]
    return spark.createDataFrame([(*r, dt.datetime(2018, 6, 1), "made_up.csv") for r in rows], contract.bronze_schema)


def test_late_rate(spark, raw):
    m = Marketplace(spark, raw, as_of=AS_OF)
    rows = {(r[0], r[1]): tuple(r)[2:] for r in A.late_rate(m.item_columns("category_name_english", "purchase_date_key", "price", "is_late")).collect()}
    # five of the six items belong to orders that have or miss their date; o5 is still in time
    assert rows == {("HOMEGARDEN", "2018-01"): (4, Decimal("190.00"), 2, 3, 2 / 3), ("UNASSIGNED", "2018-01"): (2, Decimal("0.00"), 1, 2, 0.5)}


def test_late_rate_reads_only_what_it_uses(spark, data_root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        catalog.late_rate(spark, os.path.join(data_root, "sf0.001")).explain("formatted")
    read = {t for t in FEED_BY_TABLE if f"{t}.parquet" in out.getvalue()}
    assert read == {"raw_order_items", "raw_orders", "raw_products", "raw_translation"}


ORDERS = [
    ("o1", "c", "shipped", "2018-01-01 10:00:00", "2018-01-02 10:00:00", "2018-01-03 23:00:00", None, "2018-01-10 00:00:00"),
    ("o2", "c", None, None, None, None, None, "2018-01-31 00:00:00"),
    ("o3", "c", "canceled", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00"),
    ("o4", "c", "created", "2018-01-01 10:00:00", None, None, None, "2018-02-01 00:00:00"),
    ("o5", "c", "delivered", "2018-01-01 10:00:00", None, "2018-01-05 12:00:00", "2018-01-09 00:00:00", "2018-01-08 00:00:00"),
    ("o6", "c", "delivered", "2018-01-01 10:00:00", None, "2018-01-05 12:00:00", "2018-01-08 00:00:00", "2018-01-08 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p", "s1", "2018-01-04 00:00:00", "10.00", None), ("o1", "2", "p", "s1", None, "5.00", "1.50"),
    ("o5", "1", "p", "s1", "2018-01-05 11:00:00", "1.00", "1.00"), ("o5", "2", "p", "s2", "2018-01-05 12:00:00", "1.00", "1.00"),
    ("o6", "1", "p", "s1", "2018-01-05 11:00:00", "1.00", "1.00"), ("o6", "1", "p", "s1", "2018-01-05 12:00:00", "1.00", "1.00"),
    ("o6", "2", "p", None, "2018-01-05 12:00:00", "1.00", "1.00"), ("o6", "3", "p", "s2", "soon", "1.00", "1.00"),
]


@pytest.fixture(scope="module")
def market(spark):
    tables = {"raw_orders": ORDERS, "raw_order_items": ITEMS}
    return Marketplace(spark, lambda table: raw_rows(spark, table, tables[table]))


def test_overdue_orders(market):
    rows = {r["order_id"]: tuple(r)[1:] for r in D.overdue_orders(market.orders, market.order_items, dt.datetime(2018, 2, 1)).collect()}
    assert rows == {"o1": ("carrier", dt.datetime(2018, 1, 3, 23), 29, 22, 2, Decimal("16.50")), "o2": (None, None, None, 1, 0, Decimal("0.00"))}


def test_handover_delays(market):
    rows = {r["seller_id"]: tuple(r)[1:] for r in D.handover_delays(market.raw("raw_order_items"), market.orders).collect()}
    assert rows == {"s1": (2, 1, 1, 1, 1.0), "s2": (1, 0, 1, 0, 0.0)}


def test_promises_are_kept_and_shorter(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    orders = Marketplace(spark, folder).orders.where(F.col("order_purchase_timestamp") >= dt.datetime(2018, 5, 1))
    promised = catalog.delivery_promise(spark, folder)
    bought = F.to_date("order_purchase_timestamp")
    rows = orders.join(promised, "order_id", "left").select(
        "promised_days", F.datediff(F.to_date("order_delivered_customer_date"), bought).alias("actual"),
        F.datediff(F.to_date("order_estimated_delivery_date"), bought).alias("estimated")).toPandas()
    assert rows["promised_days"].notna().all() and (rows["promised_days"] >= 0).all()
    done = rows.dropna()
    assert (done["actual"] <= done["promised_days"]).mean() >= 0.88
    assert (done["estimated"] - done["promised_days"]).mean() >= 1.0


def test_promise_without_a_past(market):
    places = market.order_items.select("order_id", F.lit(False).alias("customer_geo_known"), F.lit(False).alias("seller_geo_known"),
                                       F.lit(0.0).alias("avg_distance_km"))
    rows = D.delivery_promise(market.orders, places, cutoff=dt.datetime(2018, 1, 1)).collect()
    assert {r["order_id"]: r["promised_days"] for r in rows} == dict.fromkeys(["o1", "o3", "o4", "o5", "o6"], 30)


def test_complaint_terms(spark):
    # made-up reviews; the second spells its accents as separate marks
    reviews = raw_rows(spark, "raw_reviews", [
        ("r1", "o1", "1", None, "NÃO chegou, não", None, None), ("r2", "o1", "2", None, "não\n Chegou2vezes", None, None),
        ("r3", "o1", "5", None, "chegou", None, None), ("r4", "o1", "3", None, "chegou", None, None), ("r5", "o1", "4", None, None, None, None)])
    rows = {r["term"]: (r["negative_reviews"], r["positive_reviews"], r["log_odds"]) for r in complaints.complaint_terms(reviews).collect()}
    assert {t: v[:2] for t, v in rows.items()} == {"nao": (2, 0), "chegou": (2, 1), "nao chegou": (2, 0), "vezes": (1, 0)}
    assert rows["vezes"][2] == pytest.approx(math.log(1.5 * 1.5 / (1.5 * 0.5)))
