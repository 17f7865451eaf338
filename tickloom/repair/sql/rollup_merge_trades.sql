WITH terms AS (
    SELECT *, false AS loaded FROM minute_increments
    UNION ALL
    SELECT date_trunc('minute', time), product_id, last_size, last_size * price,
        if(last_size > 0, 1, 0), true
    FROM ticker
    WHERE time IS NOT NULL
)
SELECT minute, product_id, coalesce(sum(total_volume), 0) AS total_volume,
    coalesce(sum(total_volume_price), 0) AS total_volume_price,
    sum(num_trades)::BIGINT AS num_trades,
    CASE WHEN bool_and(loaded) THEN 'inserted' WHEN bool_or(loaded) THEN 'updated' ELSE 'kept' END
        AS action
FROM terms
GROUP BY ALL
