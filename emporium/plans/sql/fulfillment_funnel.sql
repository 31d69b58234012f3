, spans AS (
    SELECT 'approval' AS stage, epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS us FROM silver_orders
    UNION ALL
    SELECT 'carrier', epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) FROM silver_orders
    UNION ALL
    SELECT 'delivery', epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) FROM silver_orders
    UNION ALL
    SELECT 'total', epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) FROM silver_orders
),
stats AS (
    SELECT stage, count(*) AS orders, avg(us) / 3.6e9 AS mean_hours, quantile_cont(us, 0.5) / 3.6e9 AS median_hours
    FROM spans WHERE us IS NOT NULL GROUP BY stage
),
stages AS (SELECT unnest(['approval', 'carrier', 'delivery', 'total']) AS stage)
SELECT s.stage, coalesce(t.orders, 0) AS orders, t.mean_hours, t.median_hours
FROM stages s LEFT JOIN stats t ON s.stage = t.stage
