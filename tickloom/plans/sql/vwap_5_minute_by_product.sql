WITH grid AS (
    SELECT product_id, unnest((SELECT list(minute) FROM {{plans/vwap_5_minute}})) AS minute
    FROM products
),
ticks AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, time) AS minute FROM ticker)
SELECT product_id, minute, coalesce(sum(last_size), 0) AS total_volume,
    coalesce(sum(last_size * price), 0) AS total_volume_price,
    CASE WHEN total_volume > 0 THEN total_volume_price / total_volume ELSE 0 END AS vwap,
    count(*) FILTER (last_size > 0) AS num_trades
FROM grid LEFT JOIN ticks USING (product_id, minute)
GROUP BY product_id, minute
