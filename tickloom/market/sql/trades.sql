-- The ticks that count as trades, with their time buckets.
SELECT *, date_trunc('minute', time) AS minute, time_bucket(INTERVAL 5 MINUTE, time) AS period,
    date_trunc('hour', time) AS hour, time::DATE AS day
FROM ticker
WHERE product_id IS NOT NULL AND time IS NOT NULL AND price > 0 AND last_size > 0
