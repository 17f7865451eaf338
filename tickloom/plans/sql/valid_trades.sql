SELECT product_id, trade_id, time AS trade_time, date_trunc('minute', time) AS minute,
    time_bucket(INTERVAL 5 MINUTE, time) AS period, price, last_size, price * last_size AS notional
FROM ticker
WHERE price > 0 AND last_size > 0
