, g AS (
    SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
           CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value
    FROM silver_payments GROUP BY 1, 2
)
SELECT payment_type, payment_installments, payments, orders, total_value,
       CASE WHEN sum(total_value) OVER () <> 0 THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) END AS value_share
FROM g
