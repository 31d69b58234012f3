"""Queries without an exact reference: checked against brute force, tolerances or small SQL twins."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from emporium import catalog
from emporium.plans.model import Marketplace

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, FOLDER)


def test_robust_freight_fit_matches_numpy(spark, folder):
    m = Marketplace(spark, folder)
    facts = m.item_facts.filter(F.col("customer_present") & F.col("seller_present") & F.col("customer_geo_known")
                                & F.col("seller_geo_known") & F.col("freight_value").isNotNull())
    pts = np.array([(r[0], float(r[1])) for r in facts.select("avg_distance_km", "freight_value").collect()])
    x, y = pts[:, 0], pts[:, 1]
    keep = np.ones(len(x), dtype=bool)
    want = []
    for it in range(1, 51):
        xs, ys = x[keep], y[keep]
        slope, intercept = np.polyfit(xs, ys, 1)
        resid = ys - (intercept + slope * xs)
        rmse = math.sqrt(float(np.mean(resid ** 2)))
        want.append((it, int(keep.sum()), intercept, slope, rmse))
        if it > 1 and want[-1][1] == want[-2][1]:
            break
        full = y - (intercept + slope * x)
        keep = keep & (np.abs(full) <= 3 * rmse)
    got = [tuple(r) for r in catalog.robust_freight_fit(spark, folder).orderBy("iteration").collect()]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:], rel=1e-6)


def test_approx_distinct_customers_within_five_percent(spark, folder):
    m = Marketplace(spark, folder)
    people = m.customers.select("customer_id", "customer_unique_id")
    rows = m.orders.filter(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_id")
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM")).agg(
        F.count(F.lit(1)), F.countDistinct("customer_unique_id")).collect()}
    got = catalog.approx_distinct_customers(spark, folder).collect()
    assert {r["purchase_month"] for r in got} == set(exact)
    for r in got:
        orders, people_exact = exact[r["purchase_month"]]
        assert r["orders"] == orders
        assert abs(r["approx_customers"] - people_exact) <= 0.05 * people_exact + 1e-9


def test_approx_delivery_quantiles_rank_error(spark, folder):
    m = Marketplace(spark, folder)
    values = {}
    for r in m.item_facts.filter(F.col("delivery_days_actual").isNotNull()).select(
            "category_name_english", "delivery_days_actual").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in catalog.approx_delivery_quantiles(spark, folder).collect():
        vals = sorted(values[r["category_name_english"]])
        n = len(vals)
        assert r["items"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(lo <= k <= hi for k in ranks)


REFERENTIAL_SQL = """
, rel AS (
    SELECT 'ORDER_ITEM' AS source_table, 'PRODUCT' AS target_table, i.product_id AS violating_key
    FROM silver_order_items i WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
    UNION ALL SELECT 'ORDER_ITEM', 'SELLER', i.seller_id FROM silver_order_items i
    WHERE NOT EXISTS (SELECT 1 FROM silver_sellers s WHERE s.seller_id = i.seller_id)
    UNION ALL SELECT 'ORDER_ITEM', 'ORDER', i.order_id FROM silver_order_items i
    WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
    UNION ALL SELECT 'ORDER', 'CUSTOMER', o.customer_id FROM silver_orders o
    WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
    UNION ALL SELECT 'PAYMENT', 'ORDER', p.order_id FROM silver_payments p
    WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)
    UNION ALL SELECT 'REVIEW', 'ORDER', r.order_id FROM silver_reviews r
    WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = r.order_id)
)
SELECT source_table, target_table, violating_key, count(*) AS orphan_count FROM rel GROUP BY 1, 2, 3
"""


INCREMENTAL_GEO_SQL = """
, per_load AS (
    SELECT zip_code_prefix, CAST(loaded_at AS DATE) AS d, avg(latitude) AS latitude, avg(longitude) AS longitude,
           max(city) AS city, max(state) AS state
    FROM p_geolocation
    WHERE latitude BETWEEN -33.8 AND 5.3 AND longitude BETWEEN -74.0 AND -34.7
    GROUP BY 1, 2
)
SELECT zip_code_prefix, latitude, longitude, city, state FROM per_load
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY d DESC) = 1
"""
