SELECT source_file, 'orders' AS feed, count(*) AS rows_loaded FROM raw_orders GROUP BY source_file
