, u AS (
    SELECT 'raw_geolocation' AS t, loaded_at FROM raw_geolocation
    UNION ALL SELECT 'raw_customers', loaded_at FROM raw_customers
    UNION ALL SELECT 'raw_sellers', loaded_at FROM raw_sellers
    UNION ALL SELECT 'raw_translation', loaded_at FROM raw_translation
    UNION ALL SELECT 'raw_products', loaded_at FROM raw_products
    UNION ALL SELECT 'raw_orders', loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_order_items', loaded_at FROM raw_order_items
    UNION ALL SELECT 'raw_payments', loaded_at FROM raw_payments
    UNION ALL SELECT 'raw_reviews', loaded_at FROM raw_reviews
),
l AS (SELECT t, loaded_at, count(*) AS n FROM u GROUP BY 1, 2)
SELECT t AS table_name, max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMP '2019-04-01 00:00:00') - epoch_us(max(loaded_at))) / 3.6e9 AS hours_since_load,
       arg_max(n, loaded_at) AS rows_last_load, count(*) AS loads
FROM l GROUP BY 1
