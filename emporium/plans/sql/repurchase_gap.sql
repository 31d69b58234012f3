, po AS (
    SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS t
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
g AS (
    SELECT p, CAST(CAST(t AS DATE) - CAST(lag(t) OVER (PARTITION BY p ORDER BY t, order_id) AS DATE) AS BIGINT) AS gap
    FROM po
)
SELECT gap AS gap_days, count(*) AS gaps, count(DISTINCT p) AS people FROM g WHERE gap IS NOT NULL GROUP BY 1
