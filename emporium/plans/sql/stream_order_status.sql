, per_load AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date FROM g_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, CAST(loaded_at AS DATE) ORDER BY
        order_purchase_timestamp DESC NULLS LAST, loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST,
        order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
        order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
        order_estimated_delivery_date DESC NULLS LAST) = 1
),
first_load AS (SELECT * FROM per_load QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date) = 1),
last_load AS (SELECT * FROM per_load QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) = 1)
SELECT f.order_id, f.customer_id, l.order_status, f.order_purchase_timestamp, l.order_delivered_customer_date,
       f.order_estimated_delivery_date
FROM first_load f JOIN last_load l ON f.order_id = l.order_id
