, per_table AS (
    SELECT 'raw_customers' AS table_name,
           (SELECT count(*) FROM raw_customers) AS row_count,
           (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)) AS versions
        FROM (SELECT trim(lower(customer_id)) AS k0, loaded_at, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM raw_customers)
        WHERE k0 IS NOT NULL
        GROUP BY k0
    )
    UNION ALL
    SELECT 'raw_sellers' AS table_name,
           (SELECT count(*) FROM raw_sellers) AS row_count,
           (SELECT count(*) FROM raw_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(seller_zip_code_prefix, seller_city, seller_state)) AS versions
        FROM (SELECT trim(lower(seller_id)) AS k0, loaded_at, seller_zip_code_prefix, seller_city, seller_state FROM raw_sellers)
        WHERE k0 IS NOT NULL
        GROUP BY k0
    )
    UNION ALL
    SELECT 'raw_products' AS table_name,
           (SELECT count(*) FROM raw_products) AS row_count,
           (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)) AS versions
        FROM (SELECT trim(lower(product_id)) AS k0, loaded_at, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products)
        WHERE k0 IS NOT NULL
        GROUP BY k0
    )
    UNION ALL
    SELECT 'raw_orders' AS table_name,
           (SELECT count(*) FROM raw_orders) AS row_count,
           (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) AS versions
        FROM (SELECT trim(lower(order_id)) AS k0, loaded_at, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM raw_orders)
        WHERE k0 IS NOT NULL
        GROUP BY k0
    )
    UNION ALL
    SELECT 'raw_order_items' AS table_name,
           (SELECT count(*) FROM raw_order_items) AS row_count,
           (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, k1, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(product_id, seller_id, shipping_limit_date, price, freight_value)) AS versions
        FROM (SELECT trim(lower(order_id)) AS k0, CASE WHEN regexp_matches(order_item_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,0)) AS BIGINT) END AS k1, loaded_at, product_id, seller_id, shipping_limit_date, price, freight_value FROM raw_order_items)
        WHERE k0 IS NOT NULL AND k1 IS NOT NULL
        GROUP BY k0, k1
    )
    UNION ALL
    SELECT 'raw_payments' AS table_name,
           (SELECT count(*) FROM raw_payments) AS row_count,
           (SELECT count(*) FROM raw_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, k1, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(payment_type, payment_installments, payment_value)) AS versions
        FROM (SELECT trim(lower(order_id)) AS k0, CASE WHEN regexp_matches(payment_sequential, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN try_cast(try_cast(trim(payment_sequential) AS DECIMAL(38,0)) AS BIGINT) END AS k1, loaded_at, payment_type, payment_installments, payment_value FROM raw_payments)
        WHERE k0 IS NOT NULL AND k1 IS NOT NULL
        GROUP BY k0, k1
    )
    UNION ALL
    SELECT 'raw_reviews' AS table_name,
           (SELECT count(*) FROM raw_reviews) AS row_count,
           (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)) AS exact_repeat_rows,
           count(*) AS distinct_keys,
           count(*) FILTER (WHERE loads > 1) AS keys_in_several_loads,
           count(*) FILTER (WHERE versions > 1) AS keys_with_changed_values
    FROM (
        SELECT k0, k1, count(DISTINCT loaded_at) AS loads, count(DISTINCT row(review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)) AS versions
        FROM (SELECT trim(lower(review_id)) AS k0, trim(lower(order_id)) AS k1, loaded_at, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp FROM raw_reviews)
        WHERE k0 IS NOT NULL AND k1 IS NOT NULL
        GROUP BY k0, k1
    )
)
SELECT * FROM per_table
