, s AS (
    SELECT trim(lower(order_id)) AS order_id, trim(upper(order_status)) AS order_status,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS versions
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1, 2
)
SELECT order_id, order_status,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY first_loaded_at, order_status NULLS FIRST) AS BIGINT) AS seq,
       first_loaded_at, last_loaded_at, versions
FROM s
