SELECT 'orders' AS feed, count(*) AS rows_loaded FROM raw_orders
UNION ALL SELECT 'items', count(*) FROM raw_order_items
UNION ALL SELECT 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'reviews', count(*) FROM raw_reviews
UNION ALL SELECT 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'translation', count(*) FROM raw_translation
