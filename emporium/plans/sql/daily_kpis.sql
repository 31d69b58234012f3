, it AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f FROM silver_order_items GROUP BY 1),
rv AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn FROM silver_reviews GROUP BY 1)
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders,
       CAST(coalesce(sum(it.n), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(it.p), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(it.f), 0) AS DECIMAL(20,2)) AS freight,
       count(*) FILTER (WHERE o.order_status IN ('CANCELED', 'UNAVAILABLE')) AS failed_orders,
       CASE WHEN sum(rv.sn) > 0 THEN sum(rv.ss)::DOUBLE / sum(rv.sn) END AS mean_review_score
FROM silver_orders o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN rv ON o.order_id = rv.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
