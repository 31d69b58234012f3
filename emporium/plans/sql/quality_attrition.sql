, flags AS (
    SELECT 'GEOLOCATION' AS entity,
           geolocation_zip_code_prefix IS NULL
             OR NOT coalesce(try_cast(geolocation_lat AS DOUBLE) BETWEEN -33.8 AND 5.3
                             AND try_cast(geolocation_lng AS DOUBLE) BETWEEN -74.0 AND -34.7, false) AS rejected,
           geolocation_zip_code_prefix IS NULL
             OR coalesce(try_cast(geolocation_lat AS DOUBLE) NOT BETWEEN -33.8 AND 5.3, false)
             OR coalesce(try_cast(geolocation_lng AS DOUBLE) NOT BETWEEN -74.0 AND -34.7, false) AS audited
    FROM raw_geolocation
    UNION ALL SELECT 'CUSTOMER', customer_id IS NULL, customer_id IS NULL FROM raw_customers
    UNION ALL SELECT 'SELLER', seller_id IS NULL, seller_id IS NULL FROM raw_sellers
    UNION ALL SELECT 'PRODUCT', product_id IS NULL, product_id IS NULL FROM raw_products
    UNION ALL
    SELECT 'ORDER',
           raw_id_null OR NOT (coalesce(order_delivered_customer_date >= order_purchase_timestamp, false) OR raw_delivery_null),
           raw_id_null OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
    FROM p_orders
    UNION ALL
    SELECT 'ORDER_ITEM',
           order_id IS NULL OR order_item_id IS NULL
             OR NOT regexp_matches(order_item_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
             OR try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,0)) AS BIGINT) IS NULL,
           order_id IS NULL OR order_item_id IS NULL
             OR coalesce(try_cast(price AS DECIMAL(10,2)) < 0, false)
             OR coalesce(try_cast(freight_value AS DECIMAL(10,2)) < 0, false)
    FROM raw_order_items
    UNION ALL
    SELECT 'PAYMENT',
           order_id IS NULL OR payment_sequential IS NULL
             OR NOT regexp_matches(payment_sequential, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
             OR try_cast(try_cast(trim(payment_sequential) AS DECIMAL(38,0)) AS BIGINT) IS NULL,
           order_id IS NULL OR payment_sequential IS NULL
    FROM raw_payments
    UNION ALL SELECT 'REVIEW', review_id IS NULL OR order_id IS NULL, review_id IS NULL OR order_id IS NULL FROM raw_reviews
),
counts AS (
    SELECT entity, count(*) AS rows_in,
           count(*) FILTER (WHERE rejected AND audited) AS rejected_audited,
           count(*) FILTER (WHERE rejected AND NOT audited) AS rejected_unaudited
    FROM flags GROUP BY entity
),
kept AS (
    SELECT 'GEOLOCATION' AS entity, count(*) AS kept FROM silver_geolocation
    UNION ALL SELECT 'CUSTOMER', count(*) FROM silver_customers
    UNION ALL SELECT 'SELLER', count(*) FROM silver_sellers
    UNION ALL SELECT 'PRODUCT', count(*) FROM silver_products
    UNION ALL SELECT 'ORDER', count(*) FROM silver_orders
    UNION ALL SELECT 'ORDER_ITEM', count(*) FROM silver_order_items
    UNION ALL SELECT 'PAYMENT', count(*) FROM silver_payments
    UNION ALL SELECT 'REVIEW', count(*) FROM silver_reviews
)
SELECT c.entity, c.rows_in, c.rejected_audited, c.rejected_unaudited,
       c.rows_in - c.rejected_audited - c.rejected_unaudited - k.kept AS collapsed, k.kept,
       CASE WHEN c.rows_in <> 0 THEN (c.rejected_audited + c.rejected_unaudited)::DOUBLE / c.rows_in END AS drop_rate
FROM counts c JOIN kept k ON c.entity = k.entity
