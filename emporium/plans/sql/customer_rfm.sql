, po AS (
    SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
      AND CAST(o.order_purchase_timestamp AS DATE) < DATE '2018-11-01'
),
it AS (SELECT order_id, sum(price) AS pr, sum(freight_value) AS fr FROM silver_order_items GROUP BY 1)
SELECT po.p AS customer_unique_id, max(po.order_purchase_timestamp) AS last_purchase,
       CAST(DATE '2018-11-01' - CAST(max(po.order_purchase_timestamp) AS DATE) AS BIGINT) AS recency_days,
       count(DISTINCT po.order_id) AS frequency,
       CAST(coalesce(sum(coalesce(it.pr, 0) + coalesce(it.fr, 0)), 0) AS DECIMAL(20,2)) AS monetary
FROM po LEFT JOIN it ON po.order_id = it.order_id GROUP BY 1
