SELECT count(*) AS orphan_items
FROM silver_order_items i
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
