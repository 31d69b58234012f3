"""Physical plans stay on the JVM, avoid Cartesian products and push filters into the scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from emporium import catalog

LAZY = ["silver_orders", "silver_geolocation", "silver_products", "fact_order_items", "late_rate",
        "fulfillment_funnel", "freight_curve", "delay_tipping_point", "repeat_purchase_rate", "cohort_retention",
        "first_order_ltv", "seller_scorecard", "customer_rfm", "daily_kpis", "payment_mix", "order_rollup",
        "payment_reconciliation", "review_response_time", "route_delivery_performance",
        "top_categories_by_state", "category_pairs", "repurchase_gap", "seller_cohorts", "estimate_accuracy",
        "geo_coverage", "translation_coverage", "order_status_history", "order_arrival_lag", "data_freshness",
        "dq_rule_counts", "dq_orphan_items", "enforce_lengths", "quality_attrition", "duplicate_load_report",
        "build_star_schema", "approx_distinct_customers", "approx_delivery_quantiles", "seller_late_trend",
        "freight_share_by_category", "freight_outliers", "robust_freight_fit"]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_or_cartesian_nodes(spark, data_root, name):
    text = plan_text(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan has {node}"


def test_change_slice_filter_reaches_the_scan(spark, data_root):
    text = plan_text(catalog.read_changes(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(catalog.payment_mix(spark, os.path.join(data_root, "sf0.001")))
    assert "source_file" not in text


@pytest.mark.parametrize("name", ["late_rate", "customer_rfm", "category_pairs", "freight_outliers", "repurchase_gap"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = getattr(catalog, name)(spark, folder).collect()
            # sums of doubles may differ in the last bits with the summation order
            results.append(sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
