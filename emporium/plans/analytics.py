"""Marketplace analytics over the silver and gold models.

Each function takes the frames it needs and returns a lazy DataFrame.  Rows
from different grains (items, payments, reviews) are reduced to order grain
before they meet, so totals never multiply; per-person and per-seller
results are computed with aggregations and joins rather than windows over a
single key, so a hot key is combined map-side before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import (
    FAILED_STATUSES,
    UNASSIGNED,
    UNKNOWN_KEY,
    as_timestamp,
    days_between,
    hours_between,
    micros_between,
    late_flag,
    month_index,
    year_month,
)
from emporium.operators import earliest_per_key
from emporium.operators.quantiles import exact_quantile
from emporium.operators.ranking import global_rank, previous_in_key

DEFAULT_AS_OF = _dt.datetime(2018, 11, 1)


def _ratio(num, den):
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _money(c):
    return c.cast("decimal(20,2)")


def _zero_money(c):
    return F.coalesce(c, F.lit(0)).cast("decimal(20,2)")


# ------------------------------------------------------------ deliveries

def late_rate(facts: DataFrame) -> DataFrame:
    """Items, revenue and late share per category and purchase month."""
    key = F.col("purchase_date_key").cast("string")
    month = F.concat(F.substring(key, 1, 4), F.lit("-"), F.substring(key, 5, 2))
    grouped = facts.groupBy(F.col("category_name_english"), month.alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("items"),
        _money(F.sum("price")).alias("revenue"),
        F.count_if(F.col("is_late") == 1).alias("late_items"),
        F.count("is_late").alias("flagged_items"),
    )
    return grouped.select(
        "category_name_english", "purchase_month", "items", "revenue", "late_items", "flagged_items",
        _ratio(F.col("late_items"), F.col("flagged_items")).alias("late_rate"),
    )


FUNNEL_STAGES = (
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("carrier", "order_approved_at", "order_delivered_carrier_date"),
    ("delivery", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("total", "order_purchase_timestamp", "order_delivered_customer_date"),
)


def fulfillment_funnel(orders: DataFrame) -> DataFrame:
    """Per stage: orders with both times, mean and exact median hours spent."""
    spans = orders.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"),
                 micros_between(start, end)
                 .alias("micros"))
        for stage, start, end in FUNNEL_STAGES
    ]))).filter(F.col("micros").isNotNull())
    stats = spans.groupBy("stage").agg(
        F.count(F.lit(1)).alias("orders"), (F.avg("micros") / 3.6e9).alias("mean_hours"))
    median = exact_quantile(spans, ["stage"], "micros", 0.5, "median_micros")
    stages = orders.sparkSession.createDataFrame([(s,) for s, _, _ in FUNNEL_STAGES], "stage string")
    return (
        stages.join(stats, "stage", "left").join(median, "stage", "left")
        .select("stage", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "mean_hours",
                (F.col("median_micros") / 3.6e9).alias("median_hours"))
    )


def _known_locations(facts: DataFrame) -> DataFrame:
    return facts.filter(
        F.col("customer_present") & F.col("seller_present")
        & F.col("customer_geo_known") & F.col("seller_geo_known")
        & F.col("freight_value").isNotNull()
    )


def freight_curve(facts: DataFrame) -> DataFrame:
    """Per 250 km band of seller-to-customer distance: items, mean freight, freight per km."""
    rows = _known_locations(facts)
    band = (F.floor(F.col("avg_distance_km") / 250) * 250).cast("bigint")
    grouped = rows.groupBy(band.alias("band_start_km")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
        F.sum(F.col("freight_value").cast("double")).alias("__freight"),
        F.sum("avg_distance_km").alias("__km"),
    )
    return grouped.select("band_start_km", "items", "mean_freight",
                          _ratio(F.col("__freight"), F.col("__km")).alias("freight_per_km"))


def freight_fit(rows: DataFrame) -> tuple[float | None, float | None]:
    """Ordinary least squares of freight on distance: (intercept, slope).

    One global aggregation; only the two coefficients reach the driver.
    """
    fit = rows.agg(
        F.regr_intercept(F.col("freight_value").cast("double"), "avg_distance_km").alias("intercept"),
        F.regr_slope(F.col("freight_value").cast("double"), "avg_distance_km").alias("slope"),
    ).first()
    return fit["intercept"], fit["slope"]


def freight_outliers(facts: DataFrame) -> DataFrame:
    """Sellers ranked by mean residual above the straight-line freight fit."""
    rows = _known_locations(facts)
    intercept, slope = freight_fit(rows)
    fitted = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("avg_distance_km")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("freight_value").cast("double") - fitted).alias("mean_residual"),
    )
    ranked = global_rank(per_seller, "mean_residual", descending=True, alias="outlier_rank")
    return ranked.select("seller_id", "items", "mean_residual", "outlier_rank")


def robust_freight_fit(facts: DataFrame, threshold: float = 3.0, max_iterations: int = 50) -> DataFrame:
    """Refit the freight line without outliers until no row is dropped.

    The (distance, freight) pairs are computed once and checkpointed to the
    session's shared checkpoint folder, cutting the lineage back to the raw
    tables; each iteration then runs two distributed aggregations over the
    rows still in the set (coefficients, then the residual spread), and the
    set is the checkpointed rows filtered by every earlier iteration's bound.
    Only the per-iteration coefficients reach the driver.
    """
    from emporium.session import shared_dir

    spark = facts.sparkSession
    shared_dir(spark)
    base = _known_locations(facts).select(
        F.col("freight_value").cast("double").alias("y"), F.col("avg_distance_km").alias("x")).checkpoint()
    current = base
    results = []
    prev_n = None
    for iteration in range(1, max_iterations + 1):
        stats = current.agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
        ).first()
        n, intercept, slope = stats["n"], stats["intercept"], stats["slope"]
        if intercept is None or slope is None:
            rmse = None
        else:
            resid = F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("x"))
            rmse = current.agg(F.sqrt(F.avg(resid * resid)).alias("rmse")).first()["rmse"]
        results.append((iteration, n, intercept, slope, rmse))
        if prev_n is not None and n == prev_n:
            break
        prev_n = n
        if rmse is None:
            break
        bound = threshold * rmse
        resid = F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("x"))
        nxt = current.filter(F.abs(resid) <= F.lit(bound))
        current = nxt
    return spark.createDataFrame(
        results, "iteration bigint, rows_used bigint, intercept double, slope double, rmse double")


def delay_tipping_point(orders: DataFrame, reviews: DataFrame, min_orders: int = 30) -> DataFrame:
    """Mean order review score per day of delivery delay, flagging the steepest drop."""
    scores = reviews.filter(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.avg("review_score").alias("order_score"))
    delivered = orders.filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", days_between("order_estimated_delivery_date", "order_delivered_customer_date")
             .alias("delay_days"))
    per_delay = delivered.join(scores, "order_id", "inner").groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("mean_score"))
    kept = per_delay.filter(F.col("orders") >= min_orders)
    # the windows below run over one row per delay value
    w = Window.orderBy("delay_days")
    with_drop = kept.withColumn("drop", F.lag("mean_score").over(w) - F.col("mean_score"))
    best = Window.orderBy(F.desc_nulls_last("drop"), F.asc("delay_days"))
    flagged = with_drop.withColumn("__rank", F.row_number().over(best))
    return flagged.select(
        F.col("delay_days").cast("bigint"), F.col("orders").cast("bigint"), "mean_score", "drop",
        ((F.col("__rank") == 1) & F.col("drop").isNotNull()).alias("is_steepest"),
    )


def estimate_accuracy(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: slack between promised and actual delivery dates."""
    done = orders.filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select("customer_id", days_between("order_delivered_customer_date", "order_estimated_delivery_date")
             .alias("slack"))
    joined = done.join(customers.select("customer_id", "state"), "customer_id", "inner")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("slack").cast("double").alias("mean_slack_days"),
        F.avg((F.col("slack") >= 0).cast("double")).alias("on_time_share"),
        F.avg(F.when(F.col("slack") < 0, -F.col("slack"))).cast("double").alias("late_days_mean"),
    )


def route_delivery_performance(facts: DataFrame) -> DataFrame:
    """Per seller state to customer state route: items, orders, days, lateness and distance."""
    rows = facts.filter(F.col("customer_present") & F.col("seller_present"))
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.avg("delivery_days_actual").cast("double").alias("mean_days_actual"),
        F.avg("is_late").cast("double").alias("late_rate"),
        F.avg("avg_distance_km").alias("mean_distance_km"),
    )


def approx_delivery_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory is
    bounded by ``accuracy`` whatever the group size; rank error is about
    1 / accuracy.
    """
    rows = facts.filter(F.col("delivery_days_actual").isNotNull())
    q = F.percentile_approx("delivery_days_actual", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("category_name_english").agg(F.count(F.lit(1)).alias("items"), q.alias("__q"))
    return grouped.select("category_name_english", "items",
                          F.col("__q")[0].cast("bigint").alias("p50"),
                          F.col("__q")[1].cast("bigint").alias("p90"),
                          F.col("__q")[2].cast("bigint").alias("p99"))


# ------------------------------------------------------------- customers

def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders with a purchase time, with the ordering person's id.

    A person is a ``customer_unique_id``; orders of absent customers and of
    customers without a person id are left out.
    """
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return orders.filter(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_id", "inner")


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of people (not checkout ids) with two or more orders."""
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    per_person = orders.join(people, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("n"))
    total = per_person.agg(F.count(F.lit(1)).alias("customers"),
                           F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return total.select("customers", "repeat_customers",
                        _ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"))


def _cohorts(events: DataFrame, member: str, month_col: str) -> DataFrame:
    """Active members per first-activity month and months since; shared by customer and seller cohorts."""
    first = events.groupBy(member).agg(F.min(month_col).alias("__first"))
    tagged = events.join(first, member, "inner").select(
        member,
        year_month(F.col("__first")).alias("cohort_month"),
        (month_index(F.col(month_col)) - month_index(F.col("__first"))).alias("months_since"),
    ).distinct()
    active = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy(year_month(F.col("__first")).alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month", "inner")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active people by first-purchase month and months since that first purchase."""
    events = person_orders(orders, customers).select("customer_unique_id", "order_purchase_timestamp")
    c = _cohorts(events, "customer_unique_id", "order_purchase_timestamp")
    return c.select("cohort_month", F.col("months_since").cast("bigint"),
                    F.col("active").alias("active_customers"), "cohort_size",
                    _ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def seller_cohorts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Seller activity by first-sale month and months since first sale."""
    sales = items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").join(
        orders.filter(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "order_purchase_timestamp"),
        "order_id", "inner")
    c = _cohorts(sales.select("seller_id", "order_purchase_timestamp"), "seller_id", "order_purchase_timestamp")
    return c.select("cohort_month", F.col("months_since").cast("bigint"),
                    F.col("active").alias("active_sellers"), "cohort_size",
                    _ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def first_order_ltv(orders: DataFrame, customers: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime revenue and repeat rate by whether the person's first order was late."""
    po = person_orders(orders, customers).withColumn(
        "__late", late_flag("order_status", "order_delivered_customer_date", "order_estimated_delivery_date", as_of))
    first = earliest_per_key(po, "customer_unique_id", ["order_purchase_timestamp", "order_id"], ["__late"])
    revenue = items.filter(F.col("price").isNotNull()).groupBy("order_id").agg(F.sum("price").alias("__rev"))
    per_person = po.select("customer_unique_id", "order_id").join(revenue, "order_id", "left").groupBy(
        "customer_unique_id").agg(
        F.coalesce(F.sum("__rev"), F.lit(0)).alias("lifetime_revenue"),
        F.countDistinct("order_id").alias("n_orders"))
    joined = first.join(per_person, "customer_unique_id", "inner")
    return joined.groupBy(F.col("__late").alias("first_order_late")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("lifetime_revenue").cast("double")).alias("mean_lifetime_revenue"),
        F.avg((F.col("n_orders") >= 2).cast("double")).alias("repeat_rate"),
    )


def customer_rfm(orders: DataFrame, customers: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person at ``as_of``."""
    as_of_date = F.to_date(as_timestamp(as_of))
    po = person_orders(orders, customers).filter(F.to_date("order_purchase_timestamp") < as_of_date)
    item_totals = items.groupBy("order_id").agg(
        F.sum("price").alias("__price"), F.sum("freight_value").alias("__freight"))
    joined = po.select("customer_unique_id", "order_id", "order_purchase_timestamp").join(
        item_totals, "order_id", "left")
    per_person = joined.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum(F.coalesce(F.col("__price"), F.lit(0)) + F.coalesce(F.col("__freight"), F.lit(0))).alias("__monetary"),
    )
    return per_person.select(
        "customer_unique_id", "last_purchase",
        F.datediff(as_of_date, F.to_date("last_purchase")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        _zero_money(F.col("__monetary")).alias("monetary"),
    )


def repurchase_gap(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distribution of calendar days between a person's consecutive orders."""
    po = person_orders(orders, customers).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    # a person with a huge share of orders is split across tasks instead of windowed in one
    paired = previous_in_key(po, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                             ["order_purchase_timestamp"], prefix="__prev_")
    gaps = paired.filter(F.col("__prev_order_purchase_timestamp").isNotNull()).select(
        "customer_unique_id",
        days_between("__prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_days"))
    return gaps.groupBy("gap_days").agg(
        F.count(F.lit(1)).alias("gaps"), F.countDistinct("customer_unique_id").alias("people"))


def approx_distinct_customers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct people per purchase month (HyperLogLog++).

    The sketch merges the same whatever the partitioning, so the estimate is
    stable; ``rsd`` is the relative standard deviation.
    """
    people = customers.select("customer_id", "customer_unique_id")
    rows = orders.filter(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_id", "inner")
    return rows.groupBy(year_month("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers"),
    )


def geo_coverage(dim_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: customers and how many fall back to the unknown geography."""
    joined = customers.select("customer_id", "state").join(
        dim_customer.select("customer_id", "geography_key"), "customer_id", "inner")
    grouped = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("geography_key") == UNKNOWN_KEY).alias("unmatched"))
    return grouped.select("state", "customers", "unmatched",
                          _ratio(F.col("unmatched"), F.col("customers")).alias("unmatched_share"))


# ---------------------------------------------------------------- sellers

def seller_scorecard(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: volume, revenue, freight, late share, review score and distance."""
    rows = facts.filter(F.col("seller_present"))
    known = F.col("customer_present") & F.col("customer_geo_known") & F.col("seller_geo_known")
    base = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        _money(F.sum("price")).alias("revenue"),
        _money(F.sum("freight_value")).alias("freight"),
        F.avg("is_late").cast("double").alias("late_rate"),
        F.avg(F.when(known, F.col("avg_distance_km"))).alias("mean_distance_km"),
    )
    seller_orders = rows.select("seller_id", "order_id").distinct()
    scored = reviews.filter(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    review_means = seller_orders.join(scored, "order_id", "inner").groupBy("seller_id").agg(
        F.avg("review_score").alias("mean_review_score"))
    out = base.join(review_means, "seller_id", "left")
    return out.select("seller_id", "items", "orders", "revenue", "freight", "late_rate", "mean_review_score",
                      "mean_distance_km")


# ---------------------------------------------------------------- orders

def order_rollup(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with items, payments and reviews each reduced to order grain first."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        _money(F.sum("price")).alias("items_price"),
        _money(F.sum("freight_value")).alias("items_freight"))
    pay = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        _money(F.sum("payment_value")).alias("payment_total"))
    rev = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_score").alias("mean_review_score"))
    joined = orders.select("order_id").join(it, "order_id", "left").join(pay, "order_id", "left").join(
        rev, "order_id", "left")
    due = _zero_money(F.col("items_price")) + _zero_money(F.col("items_freight"))
    return joined.select(
        "order_id",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        "items_price", "items_freight",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        "payment_total",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "mean_review_score",
        (_zero_money(F.col("payment_total")) - due).cast("decimal(21,2)").alias("paid_minus_due"),
    )


def payment_reconciliation(rollup: DataFrame) -> DataFrame:
    """Orders with items and payments whose totals differ by more than one cent."""
    rows = rollup.filter((F.col("item_count") > 0) & (F.col("payment_count") > 0)
                         & (F.abs(F.col("paid_minus_due")) > F.lit(0.01)))
    due = (_zero_money(F.col("items_price")) + _zero_money(F.col("items_freight"))).cast("decimal(21,2)")
    return rows.select(
        "order_id", "payment_total", due.alias("items_due"),
        (F.col("payment_total") - due).cast("decimal(22,2)").alias("difference"),
    )


def daily_kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Daily orders, items, revenue, freight, failures and review score by purchase date."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__items"), F.sum("price").alias("__rev"), F.sum("freight_value").alias("__fr"))
    rv = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("__score_sum"), F.count("review_score").alias("__score_n"))
    base = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
    joined = base.join(it, "order_id", "left").join(rv, "order_id", "left")
    grouped = joined.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("__items"), F.lit(0)).cast("bigint").alias("items"),
        _zero_money(F.sum("__rev")).alias("revenue"),
        _zero_money(F.sum("__fr")).alias("freight"),
        F.count_if(F.col("order_status").isin(*FAILED_STATUSES)).alias("failed_orders"),
        F.sum("__score_sum").alias("__ss"), F.sum("__score_n").alias("__sn"),
    )
    return grouped.select("purchase_date", "orders", "items", "revenue", "freight", "failed_orders",
                          _ratio(F.col("__ss"), F.col("__sn")).alias("mean_review_score"))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and value share per payment type and instalment count."""
    grouped = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        _money(F.sum("payment_value")).alias("total_value"))
    # the share's denominator is a window over one row per group
    total = F.sum("total_value").over(Window.partitionBy())
    return grouped.select("payment_type", "payment_installments", "payments", "orders", "total_value",
                          _ratio(F.col("total_value"), total).alias("value_share"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per creation month: reviews, exact median answer hours and share answered within 48 hours."""
    rows = reviews.filter(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    rows = rows.select(
        year_month("review_creation_date").alias("creation_month"),
        micros_between("review_creation_date", "review_answer_timestamp").alias("micros"))
    stats = rows.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg((F.col("micros") <= 48 * 3_600_000_000).cast("double")).alias("within_48h_share"))
    median = exact_quantile(rows, ["creation_month"], "micros", 0.5, "median_micros")
    return stats.join(median, "creation_month", "inner").select(
        "creation_month", "reviews", (F.col("median_micros") / 3.6e9).alias("median_hours"), "within_48h_share")


# ------------------------------------------------------------- categories

def top_categories_by_state(facts: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue categories per customer state."""
    rows = facts.filter(F.col("customer_present"))
    revenue = rows.groupBy("customer_state", "category_name_english").agg(
        _zero_money(F.sum("price")).alias("revenue"))
    # ranking runs over one row per state and category
    w = Window.partitionBy("customer_state").orderBy(F.desc("revenue"), F.asc("category_name_english"))
    ranked = revenue.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(F.col("customer_state").alias("state"), F.col("rank").cast("bigint"),
                         "category_name_english", "revenue")


def category_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders holding items of both categories, per unordered category pair.

    Each order is reduced to its sorted set of categories; orders are then
    counted per distinct set, and only the distinct sets are expanded into
    pairs, so no order emits its own pairs.
    """
    cats = items.join(products.select("product_id", "category_name_english"), "product_id", "left").select(
        "order_id", F.coalesce("category_name_english", F.lit(UNASSIGNED)).alias("category"))
    sets = cats.distinct().groupBy("order_id").agg(F.sort_array(F.collect_list("category")).alias("cats"))
    per_set = sets.filter(F.size("cats") >= 2).groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(
        F.explode(F.expr(
            "flatten(transform(sequence(1, size(cats) - 1), "
            "i -> transform(slice(cats, i + 1, size(cats) - i), x -> named_struct('a', cats[i - 1], 'b', x))))"
        )).alias("p"), "n")
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("n").cast("bigint").alias("orders"))


def translation_coverage(products_with_keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per cleaned raw category of silver products: products and whether a translation exists."""
    keys = lookup.select(F.col("category_key").alias("__k")).distinct()
    grouped = products_with_keys.groupBy(F.col("__category_key").alias("category_key")).agg(
        F.count(F.lit(1)).alias("products"))
    joined = grouped.join(keys, F.col("category_key") == F.col("__k"), "left")
    return joined.select("category_key", "products", F.col("__k").isNotNull().alias("translated"))


# ------------------------------------------------------------ raw history

def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """Every distinct status an order was sent with, numbered in load order."""
    rows = raw_orders.filter(F.col("order_id").isNotNull()).select(
        F.trim(F.lower("order_id")).alias("order_id"), F.trim(F.upper("order_status")).alias("order_status"),
        "loaded_at")
    per_status = rows.groupBy("order_id", "order_status").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("versions"))
    # numbering runs over the few statuses of each order
    w = Window.partitionBy("order_id").orderBy("first_loaded_at", F.asc_nulls_first("order_status"))
    return per_status.select("order_id", "order_status", F.row_number().over(w).cast("bigint").alias("seq"),
                             "first_loaded_at", "last_loaded_at", "versions")


def order_arrival_lag(raw_orders: DataFrame) -> DataFrame:
    """Per load month: order rows, rows loaded over 48 hours after their newest business time."""
    from emporium.plans.silver import parse_orders
    parsed = parse_orders(raw_orders)
    event = F.greatest("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                       "order_delivered_customer_date")
    rows = parsed.select("loaded_at", event.alias("event_time")).filter(F.col("event_time").isNotNull())
    lag_micros = micros_between("event_time", "loaded_at")
    rows = rows.select(year_month("loaded_at").alias("load_month"), lag_micros.alias("lag"),
                       (F.col("event_time") > F.col("loaded_at")).alias("early"))
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 48 * 3_600_000_000).alias("late_rows"),
        (F.max("lag") / 8.64e10).alias("max_lag_days"),
        F.count_if("early").alias("early_rows"),
    )


def data_freshness(raw_tables: dict[str, DataFrame], as_of=_dt.datetime(2019, 4, 1)) -> DataFrame:
    """Per raw table: latest load, its age in hours at ``as_of``, its size and the number of loads."""
    frames = []
    for name, df in raw_tables.items():
        loads = df.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n"))
        summary = loads.agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.max_by("n", "loaded_at").alias("rows_last_load"),
            F.count(F.lit(1)).alias("loads"))
        frames.append(summary.select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    hours = hours_between(F.col("last_loaded_at"), as_timestamp(as_of))
    return out.select("table_name", "last_loaded_at", hours.alias("hours_since_load"),
                      F.col("rows_last_load").cast("bigint"), F.col("loads").cast("bigint"))


def seller_late_trend(facts: DataFrame) -> DataFrame:
    """Per seller and purchase month: items and late share, to spot sellers getting less punctual."""
    key = F.col("purchase_date_key").cast("string")
    month = F.concat(F.substring(key, 1, 4), F.lit("-"), F.substring(key, 5, 2))
    grouped = facts.filter(F.col("seller_present")).groupBy("seller_id", month.alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("is_late") == 1).alias("late_items"),
        F.count("is_late").alias("flagged_items"),
    )
    return grouped.select("seller_id", "purchase_month", "items", "late_items", "flagged_items",
                          _ratio(F.col("late_items"), F.col("flagged_items")).alias("late_rate"))


def freight_share_by_category(facts: DataFrame) -> DataFrame:
    """Freight as a share of item price per category and 250 km band (known locations, priced items)."""
    rows = _known_locations(facts).filter(F.col("price").isNotNull())
    band = (F.floor(F.col("avg_distance_km") / 250) * 250).cast("bigint")
    grouped = rows.groupBy("category_name_english", band.alias("band_start_km")).agg(
        F.count(F.lit(1)).alias("items"),
        _money(F.sum("price")).alias("total_price"),
        _money(F.sum("freight_value")).alias("total_freight"))
    return grouped.select("category_name_english", "band_start_km", "items", "total_price", "total_freight",
                          _ratio(F.col("total_freight"), F.col("total_price")).alias("freight_share"))


def seller_review_trend(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: scored reviews of the seller's orders, mean score and share of 1-2 scores.

    Orders are reduced to one row per seller first, so an order with several
    items of one seller counts its reviews once.
    """
    key = F.col("purchase_date_key").cast("string")
    month = F.concat(F.substring(key, 1, 4), F.lit("-"), F.substring(key, 5, 2))
    orders = facts.filter(F.col("seller_present")).select("seller_id", "order_id", month.alias("purchase_month")) \
        .distinct()
    scored = reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = orders.join(scored, "order_id", "inner")
    return joined.groupBy("seller_id", "purchase_month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("negative_share"),
    )
