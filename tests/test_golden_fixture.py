"""A hand-made load that fires every audit rule once and reaches every late-flag branch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions import UNKNOWN_KEY
from emporium.plans.gold import build_gold
from emporium.plans.silver import build_silver
from emporium.sources.contracts import FEED_BY_NAME

LOADED = dt.datetime(2018, 1, 31, 6, 0)
AS_OF = dt.datetime(2018, 2, 1)
NOW = dt.datetime(2018, 2, 1, 6, 0)

# Made-up rows for the test (one load); None is an empty CSV field.
ROWS = {
    "geolocation": [
        ("01310", "-23.5", "-46.5", "sao paulo", "sp"),
        ("01310", "-23.75", "-46.75", "são paulo", "sp"),
        ("87010", "-23.5", "-52.0", "maringá", "pr"),
        ("20040", "5.3", "-34.7", "d'oeste", "rj"),
        ("01310", "40.5", "-46.5", "porto", "sp"),
        ("01310", "bad", "-46.5", "sao paulo", "sp"),
        (None, "-23.5", "-46.5", "nowhere", "sp"),
    ],
    "customers": [
        ("c1", "u1", "01310", "sao paulo", "sp"),
        (" C2 ", "u1", "87010", "maringá", "pr"),
        ("c3", "u3", "99999", "elsewhere", "xx"),
        (None, "u4", "01310", "sao paulo", "sp"),
    ],
    "sellers": [("s1", "01310", "sao paulo", "sp"), (None, "01310", "sao paulo", "sp")],
    "translation": [("casa_jardim", "home_garden"), ("casa_jardim", "garden_home")],
    "products": [
        ("p1", "casa_jardim", None, None, None, "500", "10", "20", "30"),
        ("p2", "outros", None, None, None, "1.5", "10", None, "30"),
        (None, "casa_jardim", None, None, None, "1", "1", "1", "1"),
    ],
    "orders": [
        ("o1", "c1", "delivered", "2018-01-01 23:59:00", "2018-01-02 01:00:00", "2018-01-03 09:00:00",
         "2018-01-05 00:01:00", "2018-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-06 08:00:00", None, None, "2018-01-10 10:00:00", "2018-01-10 00:00:00"),
        ("o3", "c3", "canceled", "2018-01-07 08:00:00", None, None, None, "2018-03-01 00:00:00"),
        ("o4", "c9", "shipped", "2018-01-08 08:00:00", None, None, None, "2018-01-20 00:00:00"),
        ("o5", "c1", "shipped", "2018-01-30 08:00:00", None, None, None, "2018-02-15 00:00:00"),
        ("o6", "c1", "delivered", "2018-01-09 08:00:00", None, None, "2018-01-08 08:00:00", "2018-01-20 00:00:00"),
        ("o7", "c1", "delivered", "2018-01-09 08:00:00", None, None, "bad", "2018-01-20 00:00:00"),
        (None, "c1", "shipped", "2018-01-09 08:00:00", None, None, None, "2018-01-20 00:00:00"),
    ],
    "items": [
        ("o1", "1", "p1", "s1", None, "100.00", "10.00"),
        ("o1", "2", "p9", "s1", None, "-5.00", "2.50"),
        ("o2", "1", "p2", "s1", None, "bad", "7.00"),
        ("o3", "1", "p1", "s1", None, "20.00", "3.00"),
        ("o4", "1", "p1", "s1", None, "30.00", "4.00"),
        ("o5", "1", "p1", "s9", None, "40.00", "5.00"),
        ("o6", "1", "p1", "s1", None, "50.00", "6.00"),
        ("o1", None, "p1", "s1", None, "1.00", "1.00"),
    ],
    "payments": [
        ("o1", "1", "credit_card", "3", "100.00"),
        ("o1", "2", "voucher", "1", "-12.50"),
        ("o6", "1", "boleto", "1", "56.00"),
        ("o2", None, "voucher", "1", "7.00"),
    ],
    "reviews": [
        ("r1", "o1", "3", None, None, "2018-01-06 00:00:00", "2018-01-07 12:00:00"),
        ("r1", "o1", "5", None, 'said "fine", then\nchanged it', "2018-01-06 00:00:00", "2018-01-08 12:00:00"),
        ("r1", "o2", "1", None, None, "bad", None),
        (None, "o3", "2", None, None, "2018-01-09 00:00:00", None),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    frames = {}
    for feed, rows in ROWS.items():
        contract = FEED_BY_NAME[feed]
        data = [tuple(r) + (LOADED, f"{feed}_20180131.csv") for r in rows]
        frames[contract.table] = spark.createDataFrame(data, contract.bronze_schema)
    return frames.__getitem__


@pytest.fixture(scope="module")
def silver(raw):
    return build_silver(raw, NOW)


@pytest.fixture(scope="module")
def gold(spark, silver):
    return build_gold(spark, silver, as_of=AS_OF)


def test_geolocation_centroids(silver):
    rows = {r["zip_code_prefix"]: r for r in silver["geolocation"].collect()}
    assert set(rows) == {"01310", "87010", "20040"}
    assert rows["01310"]["latitude"] == pytest.approx(-23.625)
    assert rows["01310"]["longitude"] == pytest.approx(-46.625)
    assert rows["01310"]["city"] == "SÃO PAULO"
    assert rows["87010"]["city"] == "MARING"
    assert rows["20040"]["city"] == "DOESTE"


def test_entity_row_counts(silver):
    sizes = {name: df.count() for name, df in silver.items()}
    assert sizes == {"geolocation": 3, "customers": 3, "sellers": 1, "products": 2, "orders": 5,
                     "order_items": 7, "payments": 3, "reviews": 2}


def test_customer_ids_are_normalised(silver):
    c2 = silver["customers"].filter(F.col("customer_id") == "c2").first()
    assert c2["city"] == "MARINGÁ"


def test_products(silver, gold):
    p = {r["product_id"]: r for r in gold["dim_product"].collect()}
    assert p["p1"]["category_name_english"] == "HOMEGARDEN" and p["p1"]["product_volume_cm3"] == 6000
    assert p["p2"]["category_name_english"] == "UNASSIGNED"
    assert p["p2"]["product_weight_g"] == 2 and p["p2"]["product_volume_cm3"] is None
    assert p["UNKNOWN"]["product_key"] == UNKNOWN_KEY


def test_orders_gate(silver):
    ids = {r["order_id"] for r in silver["orders"].collect()}
    assert ids == {"o1", "o2", "o3", "o4", "o5"}


def test_payments_keep_negative_and_rejected_orders(silver):
    pays = {(r["order_id"], r["payment_sequential"]): r["payment_value"] for r in silver["payments"].collect()}
    assert pays[("o1", 2)] == Decimal("-12.50")
    assert ("o6", 1) in pays


def test_reviews(gold):
    rows = {(r["review_id"], r["order_id"]): r for r in gold["fact_reviews"].collect()}
    assert rows[("r1", "o1")]["review_score"] == 5
    assert rows[("r1", "o1")]["review_date_key"] == 20180106
    assert rows[("r1", "o2")]["review_date_key"] == 19000101


def test_item_fact(gold):
    rows = {(r["order_id"], r["order_item_id"]): r for r in gold["fact_order_items"].collect()}
    assert len(rows) == 6
    expect = {
        ("o1", 1): (Decimal("100.00"), 4, 9, 0, 0.0),
        ("o1", 2): (Decimal("0.00"), 4, 9, 0, 0.0),
        ("o2", 1): (None, 4, 4, 1, 547.986),
        ("o3", 1): (Decimal("20.00"), None, 53, 1, 5671.848),
        ("o4", 1): (Decimal("30.00"), None, 12, 1, 0.0),
        ("o5", 1): (Decimal("40.00"), None, 16, None, 0.0),
    }
    for key, (price, actual, estimated, late, km) in expect.items():
        r = rows[key]
        assert r["price"] == price
        assert r["delivery_days_actual"] == actual
        assert r["delivery_days_estimated"] == estimated
        assert r["is_late"] == late
        assert r["avg_distance_km"] == pytest.approx(km, abs=1e-3)
    assert rows[("o1", 2)]["product_key"] == UNKNOWN_KEY
    assert rows[("o4", 1)]["customer_key"] == UNKNOWN_KEY
    assert rows[("o5", 1)]["seller_key"] == UNKNOWN_KEY
