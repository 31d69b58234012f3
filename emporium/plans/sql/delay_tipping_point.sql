, sc AS (
    SELECT order_id, avg(review_score) AS s FROM silver_reviews WHERE review_score IS NOT NULL GROUP BY order_id
),
d AS (
    SELECT CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS BIGINT) AS delay_days, sc.s
    FROM silver_orders o JOIN sc ON o.order_id = sc.order_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
),
agg AS (SELECT delay_days, count(*) AS orders, avg(s) AS mean_score FROM d GROUP BY 1 HAVING count(*) >= 30),
dr AS (SELECT *, lag(mean_score) OVER (ORDER BY delay_days) - mean_score AS "drop" FROM agg)
SELECT delay_days, orders, mean_score, "drop",
       coalesce(row_number() OVER (ORDER BY "drop" DESC NULLS LAST, delay_days) = 1 AND "drop" IS NOT NULL, false) AS is_steepest
FROM dr
