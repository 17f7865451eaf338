SELECT minute, mart.total_volume AS mart_volume, mart.num_trades AS mart_trades,
    coalesce(sum(last_size), 0) AS total_volume, count(*) AS num_trades
FROM {{plans/vwap_5_minute}} AS mart JOIN ticker ON time_bucket(INTERVAL 5 MINUTE, time) = minute
GROUP BY 1, 2, 3
HAVING bool_or(last_size IS NULL OR last_size <= 0)
