, po AS (
    SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS t
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
f AS (SELECT p, min(t) AS ft FROM po GROUP BY p),
tagged AS (
    SELECT DISTINCT po.p, strftime(f.ft, '%Y-%m') AS cohort_month,
           (year(po.t) * 12 + month(po.t)) - (year(f.ft) * 12 + month(f.ft)) AS months_since
    FROM po JOIN f ON po.p = f.p
),
sizes AS (SELECT strftime(ft, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT t.cohort_month, CAST(t.months_since AS BIGINT) AS months_since, count(*) AS active_customers, s.cohort_size,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM tagged t JOIN sizes s ON t.cohort_month = s.cohort_month
GROUP BY t.cohort_month, t.months_since, s.cohort_size
