, po AS (
    SELECT c.customer_unique_id AS p, o.*
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
firsts AS (
    SELECT p, CAST(CASE WHEN order_status IN ('CANCELED', 'UNAVAILABLE') THEN 1
                   WHEN order_delivered_customer_date IS NULL AND order_estimated_delivery_date < TIMESTAMP '2018-11-01 00:00:00' THEN 1
                   WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
                   WHEN order_delivered_customer_date IS NULL THEN NULL
                   ELSE 0 END AS BIGINT) AS late
    FROM po
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY order_purchase_timestamp, order_id) = 1
),
rev AS (SELECT order_id, sum(price) AS r FROM silver_order_items WHERE price IS NOT NULL GROUP BY 1),
per AS (
    SELECT po.p, coalesce(sum(rev.r), 0) AS ltv, count(DISTINCT po.order_id) AS n
    FROM po LEFT JOIN rev ON po.order_id = rev.order_id GROUP BY po.p
)
SELECT firsts.late AS first_order_late, count(*) AS customers, avg(CAST(per.ltv AS DOUBLE)) AS mean_lifetime_revenue,
       avg(CASE WHEN per.n >= 2 THEN 1.0 ELSE 0.0 END) AS repeat_rate
FROM firsts JOIN per ON firsts.p = per.p GROUP BY 1
