"""Silver runs that write only changed rows, stored gold, and the quarantine of rejected rows, on a made-up history."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from emporium import catalog
from emporium.plans.drift import silver_drift
from emporium.plans.gold import GOLD_MODELS
from emporium.plans.orphans import orphan_backlog
from emporium.sources.contracts import FEEDS

FIRST, SECOND, THIRD = (dt.datetime(2018, 1, 2, hour) for hour in (3, 4, 5))
# Made-up rows of three loads on one day; columns that are not named are empty.
LOADS = {
    FIRST: {
        "raw_geolocation": [("01310", "-10", "-50", "a", "sp")],
        "raw_customers": [("c1", "u1", "01310", "a", "sp"), ("c2", "u2", "01310", "a", "sp"), (None, "u3", "01310", "a", "sp")],
        "raw_sellers": [("s1", "01310", "a", "sp")],
        "raw_translation": [("casa", "house")],
        "raw_products": [("p1", "casa")],
        "raw_orders": [("o1", "c1", "created", "2018-01-01 10:00:00"), ("o2", "c2", "created", "2018-01-01 11:00:00"),
                       ("o3", "c2", "delivered", "2018-01-05 00:00:00", None, None, "2018-01-04 00:00:00")],
        "raw_order_items": [("o1", "1", "p1", "s1", None, "10.00", "1.00"), ("o2", "1", "p9", "s1", None, "20.00", "2.00"),
                            ("o2", "one", "p1", "s1", None, "1.00", "1.00")],
        "raw_payments": [("o1", "1", "boleto", "1", "11.00")],
        "raw_reviews": [("r1", "o1", "5")],
    },
    SECOND: {
        "raw_geolocation": [("01310", "-20", "-40", "a", "sp"), ("99999", "80", "-40", "a", "sp"), ("99999", "?", "-40", "a", "sp")],
        "raw_customers": [("c1", "u1", None, "b", "rj")],
        "raw_orders": [("o1", "c9", "shipped", "2018-01-09 10:00:00")],
        "raw_products": [("p9", "other")],
    },
    THIRD: {"raw_orders": [("o4", "c1", "created", "2018-01-02 10:00:00")], "raw_reviews": [("r1", "o1", "1")]},
}


def rows_of_load(spark, table: str, time: dt.datetime):
    schema = next(c.bronze_schema for c in FEEDS if c.table == table)
    rows = LOADS[time].get(table, [])
    width = len(schema.fields) - 2
    return spark.createDataFrame([(*r, *[None] * (width - len(r)), time, f"{table}.csv") for r in rows], schema)


@pytest.fixture(scope="module")
def raw(spark):
    tables = {c.table: rows_of_load(spark, c.table, FIRST).union(rows_of_load(spark, c.table, SECOND)).union(
        rows_of_load(spark, c.table, THIRD)) for c in FEEDS}
    return tables.__getitem__


def test_gold_is_built_from_stored_silver(spark, data_root, scratch):
    counts = {r["model"]: r["row_count"] for r in catalog.build_star_schema(spark, os.path.join(data_root, "sf0.001"), scratch).collect()}
    assert set(counts) == set(GOLD_MODELS) and counts["dim_date"] == 1200
    for model in GOLD_MODELS:
        files = spark.table(model).inputFiles()
        assert files and all(f"/gold/{model}/run_id=1/" in f for f in files)
    lazily = catalog.fact_order_items(spark, os.path.join(data_root, "sf0.001"))
    assert spark.table("fact_order_items").exceptAll(lazily).isEmpty() and lazily.count() == counts["fact_order_items"]
