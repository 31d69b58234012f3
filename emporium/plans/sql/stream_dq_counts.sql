, flags AS (
    SELECT CAST(loaded_at AS DATE) AS d, 1 AS rule_id, CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 ELSE 0 END AS hit FROM raw_geolocation
    UNION ALL
    SELECT CAST(loaded_at AS DATE), 2,
           CASE WHEN (try_cast(geolocation_lat AS DOUBLE) IS NOT NULL AND try_cast(geolocation_lat AS DOUBLE) NOT BETWEEN -33.8 AND 5.3)
                  OR (try_cast(geolocation_lng AS DOUBLE) IS NOT NULL AND try_cast(geolocation_lng AS DOUBLE) NOT BETWEEN -74.0 AND -34.7)
                THEN 1 ELSE 0 END
    FROM raw_geolocation
    UNION ALL SELECT CAST(loaded_at AS DATE), 3, CASE WHEN raw_id_null THEN 1 ELSE 0 END FROM p_orders
    UNION ALL SELECT CAST(loaded_at AS DATE), 4, CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 1 ELSE 0 END FROM p_orders
    UNION ALL SELECT CAST(loaded_at AS DATE), 5, CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN 1 ELSE 0 END FROM raw_order_items
    UNION ALL
    SELECT CAST(loaded_at AS DATE), 6,
           CASE WHEN try_cast(price AS DECIMAL(10,2)) < 0 OR try_cast(freight_value AS DECIMAL(10,2)) < 0 THEN 1 ELSE 0 END
    FROM raw_order_items
    UNION ALL SELECT CAST(loaded_at AS DATE), 7, CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END FROM raw_customers
    UNION ALL SELECT CAST(loaded_at AS DATE), 8, CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END FROM raw_sellers
    UNION ALL SELECT CAST(loaded_at AS DATE), 9, CASE WHEN product_id IS NULL THEN 1 ELSE 0 END FROM raw_products
    UNION ALL SELECT CAST(loaded_at AS DATE), 10, CASE WHEN order_id IS NULL OR payment_sequential IS NULL THEN 1 ELSE 0 END FROM raw_payments
    UNION ALL SELECT CAST(loaded_at AS DATE), 11, CASE WHEN review_id IS NULL OR order_id IS NULL THEN 1 ELSE 0 END FROM raw_reviews
),
dates AS (SELECT DISTINCT d FROM flags),
rules AS (SELECT unnest(range(1, 12)) AS rule_id),
sums AS (SELECT d, rule_id, sum(hit) AS n FROM flags GROUP BY 1, 2)
SELECT dates.d AS load_date, CAST(rules.rule_id AS BIGINT) AS rule_id, CAST(coalesce(sums.n, 0) AS BIGINT) AS records_affected_count
FROM dates CROSS JOIN rules LEFT JOIN sums ON sums.d = dates.d AND sums.rule_id = rules.rule_id
