"""Ready-to-run queries over a folder of raw tables.

Every function here takes ``(spark, raw_dir)``, where ``raw_dir`` holds one
``<table>.parquet`` per raw feed, builds the silver and gold models as a
first run over all raw rows, and returns the query's lazy DataFrame.  They
are the entry points a scheduler or notebook calls; the logic lives in
``emporium.plans``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import analytics as A
from emporium.plans import batch as B
from emporium.plans import complaints
from emporium.plans import deliveries as D
from emporium.plans import drift
from emporium.plans import orphans
from emporium.plans import gold as G
from emporium.plans import quality as Q
from emporium.plans.model import Marketplace
from emporium.session import new_work_dir
from emporium.sources.contracts import RAW_TABLES
from emporium.sources.raw import parquet_folder

FRESHNESS_AS_OF = _dt.datetime(2019, 4, 1)


def _m(spark: SparkSession, raw_dir: str) -> Marketplace:
    """The models over the files that ``raw_dir`` holds now, stamped with the current time."""
    return Marketplace(spark, raw_dir)


# ----------------------------------------------------------------- silver

def silver_geolocation(spark, raw_dir) -> DataFrame:
    """One centroid row per zip prefix from in-bounds raw points."""
    return _m(spark, raw_dir).geolocation


def silver_customers(spark, raw_dir) -> DataFrame:
    """Current row per customer id, newest load winning."""
    return _m(spark, raw_dir).customers


def silver_sellers(spark, raw_dir) -> DataFrame:
    """Current row per seller id, newest load winning."""
    return _m(spark, raw_dir).sellers


def silver_products(spark, raw_dir) -> DataFrame:
    """Current row per product with its English category and integer sizes."""
    return _m(spark, raw_dir).products


def silver_orders(spark, raw_dir) -> DataFrame:
    """One typed row per order, gated on delivery after purchase."""
    return _m(spark, raw_dir).orders


def silver_order_items(spark, raw_dir) -> DataFrame:
    """One typed row per order line, negative money clamped to zero."""
    return _m(spark, raw_dir).order_items


def silver_payments(spark, raw_dir) -> DataFrame:
    """One typed row per order payment sequence."""
    return _m(spark, raw_dir).payments


def silver_reviews(spark, raw_dir) -> DataFrame:
    """One typed row per review and order."""
    return _m(spark, raw_dir).reviews


def category_lookup(spark, raw_dir) -> DataFrame:
    """One English category per cleaned raw category name."""
    return _m(spark, raw_dir).category_lookup


# ------------------------------------------------------------------- gold

def dim_geography(spark, raw_dir) -> DataFrame:
    """Geography dimension: hashed zip key and centroid per silver zip, plus an UNKNOWN member."""
    return _m(spark, raw_dir).dim_geography


def dim_customer(spark, raw_dir) -> DataFrame:
    """Customer dimension: hashed key, checkout id, person id and geography key."""
    return _m(spark, raw_dir).dim_customer


def dim_seller(spark, raw_dir) -> DataFrame:
    """Seller dimension: hashed key, seller id and geography key."""
    return _m(spark, raw_dir).dim_seller


def dim_product(spark, raw_dir) -> DataFrame:
    """Product dimension: hashed key, English category, sizes and volume, plus an UNKNOWN member."""
    return _m(spark, raw_dir).dim_product


def dim_date(spark, raw_dir) -> DataFrame:
    """The default 1,200-day calendar from 2016-01-01 (reads no table)."""
    return _m(spark, raw_dir).dim_date


def fact_order_items(spark, raw_dir) -> DataFrame:
    """Item-grain fact: dimension keys, date keys, money, delivery days, late flag and distance."""
    return _m(spark, raw_dir).fact_order_items


def fact_payments(spark, raw_dir) -> DataFrame:
    """Payment-grain fact, one row per silver payment."""
    return _m(spark, raw_dir).fact_payments


def fact_reviews(spark, raw_dir) -> DataFrame:
    """Review-grain fact: score and creation date key per review and order."""
    return _m(spark, raw_dir).fact_reviews


def build_star_schema(spark, raw_dir, work_dir: str | None = None) -> DataFrame:
    """Store silver and gold in one run, register the eight gold models as views and return their row counts."""
    store = B.SilverStore(spark, work_dir or new_work_dir(spark, "gold"))
    B.run_silver(spark, parquet_folder(spark, raw_dir), store, with_gold=True)
    models = {name: store.gold(name) for name in G.GOLD_MODELS}
    G.register_views(models)
    return G.model_row_counts(models)


# -------------------------------------------------------------- analytics

def late_rate(spark, raw_dir) -> DataFrame:
    """Items, revenue and late share per product category and purchase month."""
    return A.late_rate(_m(spark, raw_dir).item_columns("category_name_english", "purchase_date_key", "price", "is_late"))


def fulfillment_funnel(spark, raw_dir) -> DataFrame:
    """Orders reaching each fulfilment stage, with mean and median hours spent in it."""
    return A.fulfillment_funnel(_m(spark, raw_dir).orders)


def freight_curve(spark, raw_dir) -> DataFrame:
    """Items, mean freight and freight per km per 250 km distance band (known locations only)."""
    return A.freight_curve(_m(spark, raw_dir).item_facts)


def freight_outliers(spark, raw_dir) -> DataFrame:
    """Sellers ranked by mean freight residual above a least-squares line on distance."""
    return A.freight_outliers(_m(spark, raw_dir).item_facts)


def robust_freight_fit(spark, raw_dir) -> DataFrame:
    """Freight-on-distance line refit without outlying items until stable, one row per iteration."""
    return A.robust_freight_fit(_m(spark, raw_dir).item_facts)


def delay_tipping_point(spark, raw_dir) -> DataFrame:
    """Mean review score per day of delivery delay, flagging the steepest drop."""
    m = _m(spark, raw_dir)
    return A.delay_tipping_point(m.orders, m.reviews)


def repeat_purchase_rate(spark, raw_dir) -> DataFrame:
    """Share of people (not checkout ids) with two or more orders."""
    m = _m(spark, raw_dir)
    return A.repeat_purchase_rate(m.orders, m.customers)


def cohort_retention(spark, raw_dir) -> DataFrame:
    """Active people by first-purchase month and months since."""
    m = _m(spark, raw_dir)
    return A.cohort_retention(m.orders, m.customers)


def first_order_ltv(spark, raw_dir) -> DataFrame:
    """Lifetime revenue and repeat rate by whether the person's first order was late."""
    m = _m(spark, raw_dir)
    return A.first_order_ltv(m.orders, m.customers, m.order_items)


def seller_scorecard(spark, raw_dir) -> DataFrame:
    """Per seller: items, orders, revenue, freight, late share, review score and distance."""
    m = _m(spark, raw_dir)
    return A.seller_scorecard(m.item_facts, m.reviews)


def customer_rfm(spark, raw_dir) -> DataFrame:
    """Recency, frequency and monetary value per person at 2018-11-01."""
    m = _m(spark, raw_dir)
    return A.customer_rfm(m.orders, m.customers, m.order_items)


def daily_kpis(spark, raw_dir) -> DataFrame:
    """Orders, items, revenue, freight, failures and review score per purchase date."""
    m = _m(spark, raw_dir)
    return A.daily_kpis(m.orders, m.order_items, m.reviews)


def payment_mix(spark, raw_dir) -> DataFrame:
    """Payments, orders and value share per payment type and instalment count."""
    return A.payment_mix(_m(spark, raw_dir).payments)


def order_rollup(spark, raw_dir) -> DataFrame:
    """One row per order with items, payments and reviews reduced to order grain first."""
    m = _m(spark, raw_dir)
    return A.order_rollup(m.orders, m.order_items, m.payments, m.reviews)


def payment_reconciliation(spark, raw_dir) -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than a cent."""
    m = _m(spark, raw_dir)
    return A.payment_reconciliation(A.order_rollup(m.orders, m.order_items, m.payments, m.reviews))


def review_response_time(spark, raw_dir) -> DataFrame:
    """Reviews, median answer hours and share answered within 48 hours per creation month."""
    return A.review_response_time(_m(spark, raw_dir).reviews)


def route_delivery_performance(spark, raw_dir) -> DataFrame:
    """Delivery speed and lateness per seller-state to customer-state route."""
    return A.route_delivery_performance(_m(spark, raw_dir).item_facts)


def top_categories_by_state(spark, raw_dir) -> DataFrame:
    """The three highest-revenue categories per customer state."""
    return A.top_categories_by_state(_m(spark, raw_dir).item_columns(
        "customer_present", "customer_state", "category_name_english", "price"))


def category_pairs(spark, raw_dir) -> DataFrame:
    """Orders holding items of both categories, per unordered category pair."""
    m = _m(spark, raw_dir)
    return A.category_pairs(m.order_items, m.products)


def repurchase_gap(spark, raw_dir) -> DataFrame:
    """Distribution of calendar days between a person's consecutive orders."""
    m = _m(spark, raw_dir)
    return A.repurchase_gap(m.orders, m.customers)


def seller_cohorts(spark, raw_dir) -> DataFrame:
    """Active sellers by first-sale month and months since."""
    m = _m(spark, raw_dir)
    return A.seller_cohorts(m.order_items, m.orders)


def estimate_accuracy(spark, raw_dir) -> DataFrame:
    """Slack between promised and actual delivery dates per customer state."""
    m = _m(spark, raw_dir)
    return A.estimate_accuracy(m.orders, m.customers)


def geo_coverage(spark, raw_dir) -> DataFrame:
    """Customers per state and how many fall back to the unknown geography."""
    m = _m(spark, raw_dir)
    return A.geo_coverage(m.dim_customer, m.customers)


def approx_distinct_customers(spark, raw_dir) -> DataFrame:
    """Orders and approximate distinct people per purchase month."""
    m = _m(spark, raw_dir)
    return A.approx_distinct_customers(m.orders, m.customers)


def approx_delivery_quantiles(spark, raw_dir) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per category."""
    return A.approx_delivery_quantiles(_m(spark, raw_dir).item_columns("category_name_english", "delivery_days_actual"))


def translation_coverage(spark, raw_dir) -> DataFrame:
    """Products per cleaned raw category and whether a translation exists."""
    m = _m(spark, raw_dir)
    return A.translation_coverage(m.products_keyed, m.category_lookup)


def order_status_history(spark, raw_dir) -> DataFrame:
    """Every distinct status an order was sent with, numbered in load order."""
    return A.order_status_history(_m(spark, raw_dir).raw("raw_orders"))


def order_arrival_lag(spark, raw_dir) -> DataFrame:
    """Per load month, order rows loaded more than two days after their newest business time."""
    return A.order_arrival_lag(_m(spark, raw_dir).raw("raw_orders"))


def data_freshness(spark, raw_dir) -> DataFrame:
    """Latest load, its age at 2019-04-01, its size and the number of loads per raw table."""
    m = _m(spark, raw_dir)
    return A.data_freshness({t: m.raw(t) for t in RAW_TABLES}, FRESHNESS_AS_OF)


# ---------------------------------------------------------------- quality

def dq_rule_counts(spark, raw_dir) -> DataFrame:
    """The eleven inbound audit counts over all raw rows."""
    return Q.dq_rule_counts(_m(spark, raw_dir).raw)


def dq_orphan_items(spark, raw_dir) -> DataFrame:
    """Silver order items whose product is absent from silver products."""
    m = _m(spark, raw_dir)
    return Q.dq_orphan_items(m.order_items, m.products)


def dq_referential_log(spark, raw_dir) -> DataFrame:
    """Orphan counts per relation and missing key value across silver tables."""
    m = _m(spark, raw_dir)
    return Q.dq_referential_log(m.silver(), m.now)


def enforce_lengths(spark, raw_dir) -> DataFrame:
    """Values longer than their declared width per silver table and column."""
    return Q.enforce_lengths(_m(spark, raw_dir).unchecked())


ENTITY_TABLES = {
    "GEOLOCATION": "geolocation", "CUSTOMER": "customers", "SELLER": "sellers", "PRODUCT": "products",
    "ORDER": "orders", "ORDER_ITEM": "order_items", "PAYMENT": "payments", "REVIEW": "reviews",
}


def quality_attrition(spark, raw_dir) -> DataFrame:
    """Per entity: raw rows, rejected (audited or not), collapsed, kept and drop rate."""
    m = _m(spark, raw_dir)
    kept = {entity: getattr(m, table).agg(F.count(F.lit(1)).alias("kept"))
            for entity, table in ENTITY_TABLES.items()}
    return Q.quality_attrition(m.raw, kept)


def duplicate_load_report(spark, raw_dir) -> DataFrame:
    """Per raw feed: verbatim repeats, distinct keys, re-sent keys and changed keys."""
    return Q.duplicate_load_report(_m(spark, raw_dir).raw)


# ------------------------------------------------------ batch and history

READ_SINCE = _dt.datetime(2018, 1, 1)
READ_UNTIL = _dt.datetime(2018, 7, 1)
ORDER_SPLIT_AT = _dt.datetime(2018, 6, 1)


def read_changes(spark, raw_dir, since=READ_SINCE, until=READ_UNTIL) -> DataFrame:
    """Raw order rows loaded in (since, until], the slice one silver run would consume."""
    from emporium.sources.bronze import read_changes as slice_changes

    return slice_changes(_m(spark, raw_dir).raw("raw_orders"), since, until)


def run_silver(spark, raw_dir, work_dir: str | None = None) -> DataFrame:
    """First silver run over every raw row into an empty silver store; row count per table."""
    store = B.SilverStore(spark, work_dir or new_work_dir(spark, "silver"))
    B.run_silver(spark, parquet_folder(spark, raw_dir), store)
    return B.silver_row_counts(spark, store)


def incremental_silver_batch(spark, raw_dir, work_dir: str | None = None, split_at=ORDER_SPLIT_AT) -> DataFrame:
    """Two silver runs split at a load time; per table the keys that the second one inserted, updated and left alone."""
    store = B.SilverStore(spark, work_dir or new_work_dir(spark, "silver"))
    raw = parquet_folder(spark, raw_dir)
    B.run_silver(spark, raw, store, until=split_at - _dt.timedelta(microseconds=1))
    return B.merge_report(store, B.run_silver(spark, raw, store)["run_id"])


def silver_drift(spark, raw_dir) -> DataFrame:
    """Per silver table and column, how many keys daily merges have left different from a full rebuild."""
    return drift.silver_drift(parquet_folder(spark, raw_dir))


def orphan_backlog(spark, raw_dir) -> DataFrame:
    """After each daily load, the silver rows without their parent, how many are new and how many were healed."""
    return orphans.orphan_backlog(parquet_folder(spark, raw_dir))


def rejected_rows(spark, raw_dir, work_dir: str | None = None) -> DataFrame:
    """Quarantine table of every raw row that the silver models reject, with its reason and original text."""
    path = work_dir or new_work_dir(spark, "rejected")
    rows = Q.rejected_rows(parquet_folder(spark, raw_dir))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def dq_audit_log(spark, raw_dir, work_dir: str | None = None) -> DataFrame:
    """The twelve ledger rows a first silver run over all raw rows appends."""
    store = B.SilverStore(spark, work_dir or new_work_dir(spark, "silver"))
    B.run_silver(spark, parquet_folder(spark, raw_dir), store)
    return store.audit_log()


def incremental_silver_orders(spark, raw_dir, split_at=ORDER_SPLIT_AT) -> DataFrame:
    """Silver orders after two runs split at a load time."""
    from emporium.plans.incremental import two_run_orders

    return two_run_orders(_m(spark, raw_dir).raw("raw_orders"), split_at)


def incremental_silver_geolocation(spark, raw_dir) -> DataFrame:
    """Silver geolocation after one run per load date."""
    from emporium.plans.incremental import geolocation_by_load

    m = _m(spark, raw_dir)
    return geolocation_by_load(m.raw("raw_geolocation"), m.now)


# ----------------------------------------------------------------- models

def late_delivery_model(spark, raw_dir) -> DataFrame:
    """Late-delivery probability for held-out delivered orders."""
    from emporium.plans.models import late_delivery_model as fit_and_score

    m = _m(spark, raw_dir)
    return fit_and_score(m.orders, m.item_facts)


def review_text_score(spark, raw_dir) -> DataFrame:
    """Negative-review probability for held-out reviews, from the message text."""
    from emporium.plans.models import review_text_model

    return review_text_model(_m(spark, raw_dir).raw("raw_reviews"))


def seller_late_trend(spark, raw_dir) -> DataFrame:
    """Items and late share per seller and purchase month."""
    return A.seller_late_trend(_m(spark, raw_dir).item_columns("seller_present", "seller_id", "purchase_date_key", "is_late"))


def freight_share_by_category(spark, raw_dir) -> DataFrame:
    """Freight as a share of item price per category and distance band."""
    return A.freight_share_by_category(_m(spark, raw_dir).item_facts)


def seller_review_trend(spark, raw_dir) -> DataFrame:
    """Scored reviews, mean score and share of 1-2 scores per seller and purchase month."""
    m = _m(spark, raw_dir)
    return A.seller_review_trend(m.item_columns("seller_present", "seller_id", "order_id", "purchase_date_key"), m.reviews)


# --------------------------------------------------- work lists and promises

def overdue_orders(spark, raw_dir, as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """Open orders past their promised date: where each is stuck, for how long, and its value."""
    m = _m(spark, raw_dir)
    return D.overdue_orders(m.orders, m.order_items, as_of)


def handover_delays(spark, raw_dir) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit, and items delivered late."""
    m = _m(spark, raw_dir)
    return D.handover_delays(m.raw("raw_order_items"), m.orders)


def delivery_promise(spark, raw_dir) -> DataFrame:
    """For each order since May 2018, the days within which nine in ten such orders arrive."""
    m = _m(spark, raw_dir)
    return D.delivery_promise(m.orders, m.item_columns("order_id", *sorted(G.LOCATION_COLUMNS)))


def complaint_terms(spark, raw_dir) -> DataFrame:
    """Words and word pairs by how typical they are of negative reviews."""
    return complaints.complaint_terms(_m(spark, raw_dir).raw("raw_reviews"))
