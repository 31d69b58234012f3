SELECT k.category_key, count(*) AS products, (l.category_key IS NOT NULL) AS translated
FROM silver_products_keyed k LEFT JOIN category_lookup l ON k.category_key = l.category_key
GROUP BY k.category_key, l.category_key IS NOT NULL
