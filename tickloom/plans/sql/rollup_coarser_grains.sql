WITH periods AS (
    SELECT *, unnest(['5_minutes', 'hour', 'day']) AS grain,
        time_bucket(to_minutes(unnest([5, 60, 1440])), minute) AS period_start
    FROM minute_increments
    WHERE product_id IS NOT NULL
)
SELECT grain, product_id, period_start,
    sum(total_volume) AS total_volume, sum(total_volume_price) AS total_volume_price,
    if(sum(total_volume) > 0, sum(total_volume_price) / sum(total_volume), 0) AS vwap,
    sum(num_trades)::BIGINT AS num_trades
FROM periods
GROUP BY ALL
