, sales AS (
    SELECT i.seller_id AS p, o.order_purchase_timestamp AS t
    FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL
),
f AS (SELECT p, min(t) AS ft FROM sales GROUP BY p),
tagged AS (
    SELECT DISTINCT sales.p, strftime(f.ft, '%Y-%m') AS cohort_month,
           (year(sales.t) * 12 + month(sales.t)) - (year(f.ft) * 12 + month(f.ft)) AS months_since
    FROM sales JOIN f ON sales.p = f.p
),
sizes AS (SELECT strftime(ft, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT t.cohort_month, CAST(t.months_since AS BIGINT) AS months_since, count(*) AS active_sellers, s.cohort_size,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM tagged t JOIN sizes s ON t.cohort_month = s.cohort_month
GROUP BY t.cohort_month, t.months_since, s.cohort_size
