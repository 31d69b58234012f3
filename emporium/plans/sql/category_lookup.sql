SELECT * FROM category_lookup
