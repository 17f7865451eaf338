SELECT minute, coalesce(sum(last_size), 0) AS total_volume,
    coalesce(sum(last_size * price), 0) AS total_volume_price,
    CASE WHEN total_volume > 0 THEN total_volume_price / total_volume ELSE 0 END AS vwap,
    count(*) FILTER (last_size > 0) AS num_trades
FROM (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, minute) AS minute FROM {{plans/minute_spine}})
LEFT JOIN ticker ON time_bucket(INTERVAL 5 MINUTE, time) = minute
GROUP BY minute
