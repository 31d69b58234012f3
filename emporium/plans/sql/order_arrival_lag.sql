, e AS (
    SELECT loaded_at, greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                               order_delivered_customer_date) AS et
    FROM p_orders
)
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS "rows",
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(et) > 172800000000) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(et)) / 8.64e10 AS max_lag_days,
       count(*) FILTER (WHERE et > loaded_at) AS early_rows
FROM e WHERE et IS NOT NULL GROUP BY 1
