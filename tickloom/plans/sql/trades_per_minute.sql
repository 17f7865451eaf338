SELECT date_trunc('minute', time) AS minute, coalesce(sum(last_size), 0) AS total_volume,
    coalesce(sum(last_size * price), 0) AS total_volume_price,
    count(*) FILTER (last_size > 0) AS num_trades
FROM ticker
WHERE time IS NOT NULL
GROUP BY ALL
