, it AS (
    SELECT order_id, count(*) AS item_count, CAST(sum(price) AS DECIMAL(20,2)) AS items_price,
           CAST(sum(freight_value) AS DECIMAL(20,2)) AS items_freight
    FROM silver_order_items GROUP BY 1
),
pay AS (SELECT order_id, count(*) AS payment_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_total FROM silver_payments GROUP BY 1),
rv AS (SELECT order_id, count(*) AS review_count, avg(review_score) AS mean_review_score FROM silver_reviews GROUP BY 1),
rollup_ AS (
    SELECT o.order_id, coalesce(it.item_count, 0) AS item_count, it.items_price, it.items_freight,
           coalesce(pay.payment_count, 0) AS payment_count, pay.payment_total,
           coalesce(rv.review_count, 0) AS review_count, rv.mean_review_score,
           CAST(coalesce(pay.payment_total, 0) - (coalesce(it.items_price, 0) + coalesce(it.items_freight, 0)) AS DECIMAL(21,2)) AS paid_minus_due
    FROM silver_orders o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pay ON o.order_id = pay.order_id
    LEFT JOIN rv ON o.order_id = rv.order_id
)
SELECT * FROM rollup_
