, oc AS (
    SELECT DISTINCT i.order_id, coalesce(p.category_name_english, 'UNASSIGNED') AS cat
    FROM silver_order_items i LEFT JOIN silver_products p ON i.product_id = p.product_id
)
SELECT a.cat AS category_a, b.cat AS category_b, count(DISTINCT a.order_id) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY 1, 2
