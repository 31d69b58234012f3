, pairs AS (
    SELECT DISTINCT order_id, order_purchase_timestamp AS purchase FROM p_orders
    WHERE NOT raw_id_null AND order_purchase_timestamp IS NOT NULL
)
SELECT date_trunc('hour', purchase) AS window_start, date_trunc('hour', purchase) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders
FROM pairs GROUP BY 1, 2
