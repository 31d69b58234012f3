SELECT * FROM raw_orders
WHERE loaded_at > TIMESTAMP '2018-01-01 00:00:00' AND loaded_at <= TIMESTAMP '2018-07-01 00:00:00'
