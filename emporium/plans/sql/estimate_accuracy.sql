, d AS (
    SELECT c.state,
           CAST(CAST(o.order_estimated_delivery_date AS DATE) - CAST(o.order_delivered_customer_date AS DATE) AS BIGINT) AS slack
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT state, count(*) AS orders, avg(slack) AS mean_slack_days,
       avg(CASE WHEN slack >= 0 THEN 1.0 ELSE 0.0 END) AS on_time_share,
       avg(CASE WHEN slack < 0 THEN -slack END) AS late_days_mean
FROM d GROUP BY 1
