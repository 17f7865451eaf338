WITH minutes AS (
    SELECT unnest(range(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM minute_increments
)
SELECT minute, greatest(coalesce(sum(num_trades), 0), 0)::BIGINT AS num_trades
FROM minutes LEFT JOIN minute_increments USING (minute)
GROUP BY ALL
ORDER BY minute DESC
