WITH on_time AS (SELECT * FROM {{market/trades}} WHERE received_at < period + INTERVAL 15 MINUTE)
SELECT product_id, period, count(*) AS num_trades, sum(last_size) AS total_volume,
    weighted_avg(price, last_size) AS vwap
FROM on_time
WHERE period + INTERVAL 15 MINUTE <= (SELECT max(time) FROM on_time)
GROUP BY ALL
