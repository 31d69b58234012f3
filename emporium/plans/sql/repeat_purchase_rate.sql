, per AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) END AS repeat_rate
FROM per
