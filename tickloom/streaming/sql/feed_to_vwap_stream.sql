SELECT product_id, time_bucket(INTERVAL 5 MINUTE, time) AS minute,
    coalesce(sum(last_size), 0) AS total_volume,
    coalesce(sum(last_size * price), 0) AS total_volume_price,
    CASE WHEN total_volume > 0 THEN total_volume_price / total_volume ELSE 0 END AS vwap,
    count(*) FILTER (last_size > 0) AS num_trades
FROM {{ingest/listen_to_table}}
WHERE product_id IS NOT NULL AND time IS NOT NULL
GROUP BY product_id, minute
