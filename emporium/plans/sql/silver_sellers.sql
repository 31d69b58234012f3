SELECT * FROM silver_sellers
