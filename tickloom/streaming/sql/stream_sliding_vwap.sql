SELECT product_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS num_trades, sum(last_size) AS total_volume, weighted_avg(price, last_size) AS vwap
FROM (SELECT *, period - to_minutes(5 * unnest(range(12))) AS window_start FROM {{market/trades}})
GROUP BY ALL
