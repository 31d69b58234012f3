SELECT 1 AS rule_id, 'PRIMARY_KEY_CONSTRAINT' AS metric_category, 'GEOLOCATION_RAW' AS source_entity,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS records_affected_count
FROM raw_geolocation
UNION ALL
SELECT 2, 'RANGE_BOUNDS_CONSTRAINT', 'GEOLOCATION_RAW',
       count(*) FILTER (WHERE (try_cast(geolocation_lat AS DOUBLE) IS NOT NULL AND try_cast(geolocation_lat AS DOUBLE) NOT BETWEEN -33.8 AND 5.3)
                           OR (try_cast(geolocation_lng AS DOUBLE) IS NOT NULL AND try_cast(geolocation_lng AS DOUBLE) NOT BETWEEN -74.0 AND -34.7))
FROM raw_geolocation
UNION ALL
SELECT 3, 'PRIMARY_KEY_CONSTRAINT', 'STR_ORDER_RAW', count(*) FILTER (WHERE raw_id_null) FROM p_orders
UNION ALL
SELECT 4, 'CHRONOLOGY_VIOLATION', 'STR_ORDER_RAW',
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM p_orders
UNION ALL
SELECT 5, 'PRIMARY_KEY_CONSTRAINT', 'STR_ORDER_ITEM_RAW',
       count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) FROM raw_order_items
UNION ALL
SELECT 6, 'FORMAT_VALUE_CONSTRAINT', 'STR_ORDER_ITEM_RAW',
       count(*) FILTER (WHERE try_cast(price AS DECIMAL(10,2)) < 0 OR try_cast(freight_value AS DECIMAL(10,2)) < 0)
FROM raw_order_items
UNION ALL
SELECT 7, 'PRIMARY_KEY_CONSTRAINT', 'STR_CUSTOMER_RAW', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_customers
UNION ALL
SELECT 8, 'PRIMARY_KEY_CONSTRAINT', 'STR_SELLER_RAW', count(*) FILTER (WHERE seller_id IS NULL) FROM raw_sellers
UNION ALL
SELECT 9, 'PRIMARY_KEY_CONSTRAINT', 'STR_PRODUCT_RAW', count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
UNION ALL
SELECT 10, 'PRIMARY_KEY_CONSTRAINT', 'STR_ORDER_PAYMENT_RAW',
       count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) FROM raw_payments
UNION ALL
SELECT 11, 'PRIMARY_KEY_CONSTRAINT', 'STR_ORDER_REVIEW_RAW',
       count(*) FILTER (WHERE review_id IS NULL OR order_id IS NULL) FROM raw_reviews
