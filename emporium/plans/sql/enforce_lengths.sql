, checks AS (
    SELECT 'geolocation' AS table_name, 'zip_code_prefix' AS column_name, 15 AS max_length, count(*) FILTER (WHERE length(zip_code_prefix) > 15) AS over_limit FROM silver_geolocation
    UNION ALL SELECT 'geolocation', 'city', 100, count(*) FILTER (WHERE length(city) > 100) FROM silver_geolocation
    UNION ALL SELECT 'geolocation', 'state', 10, count(*) FILTER (WHERE length(state) > 10) FROM silver_geolocation
    UNION ALL SELECT 'customers', 'customer_id', 32, count(*) FILTER (WHERE length(customer_id) > 32) FROM silver_customers
    UNION ALL SELECT 'customers', 'customer_unique_id', 32, count(*) FILTER (WHERE length(customer_unique_id) > 32) FROM silver_customers
    UNION ALL SELECT 'customers', 'zip_code_prefix', 15, count(*) FILTER (WHERE length(zip_code_prefix) > 15) FROM silver_customers
    UNION ALL SELECT 'customers', 'city', 100, count(*) FILTER (WHERE length(city) > 100) FROM silver_customers
    UNION ALL SELECT 'customers', 'state', 10, count(*) FILTER (WHERE length(state) > 10) FROM silver_customers
    UNION ALL SELECT 'sellers', 'seller_id', 32, count(*) FILTER (WHERE length(seller_id) > 32) FROM silver_sellers
    UNION ALL SELECT 'sellers', 'zip_code_prefix', 15, count(*) FILTER (WHERE length(zip_code_prefix) > 15) FROM silver_sellers
    UNION ALL SELECT 'sellers', 'city', 100, count(*) FILTER (WHERE length(city) > 100) FROM silver_sellers
    UNION ALL SELECT 'sellers', 'state', 10, count(*) FILTER (WHERE length(state) > 10) FROM silver_sellers
    UNION ALL SELECT 'products', 'product_id', 32, count(*) FILTER (WHERE length(product_id) > 32) FROM silver_products
    UNION ALL SELECT 'products', 'category_name_english', 100, count(*) FILTER (WHERE length(category_name_english) > 100) FROM silver_products
    UNION ALL SELECT 'orders', 'order_id', 32, count(*) FILTER (WHERE length(order_id) > 32) FROM silver_orders
    UNION ALL SELECT 'orders', 'customer_id', 32, count(*) FILTER (WHERE length(customer_id) > 32) FROM silver_orders
    UNION ALL SELECT 'orders', 'order_status', 20, count(*) FILTER (WHERE length(order_status) > 20) FROM silver_orders
    UNION ALL SELECT 'order_items', 'order_id', 32, count(*) FILTER (WHERE length(order_id) > 32) FROM silver_order_items
    UNION ALL SELECT 'order_items', 'product_id', 32, count(*) FILTER (WHERE length(product_id) > 32) FROM silver_order_items
    UNION ALL SELECT 'order_items', 'seller_id', 32, count(*) FILTER (WHERE length(seller_id) > 32) FROM silver_order_items
    UNION ALL SELECT 'payments', 'order_id', 32, count(*) FILTER (WHERE length(order_id) > 32) FROM silver_payments
    UNION ALL SELECT 'payments', 'payment_type', 20, count(*) FILTER (WHERE length(payment_type) > 20) FROM silver_payments
    UNION ALL SELECT 'reviews', 'review_id', 32, count(*) FILTER (WHERE length(review_id) > 32) FROM silver_reviews
    UNION ALL SELECT 'reviews', 'order_id', 32, count(*) FILTER (WHERE length(order_id) > 32) FROM silver_reviews
)
SELECT table_name, column_name, CAST(max_length AS BIGINT) AS max_length, over_limit FROM checks
