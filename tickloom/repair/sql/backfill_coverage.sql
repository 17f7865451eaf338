WITH losses AS (
    SELECT product_id, min(trade_id) AS low, max(trade_id) AS high,
        high - low + 1 - count(DISTINCT trade_id) AS num_lost
    FROM ticker
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
fresh AS (FROM ticker_backfill ANTI JOIN ticker USING (product_id, trade_id))
SELECT product_id, num_lost,
    count(DISTINCT trade_id) FILTER (trade_id BETWEEN low AND high) AS num_recovered,
    num_lost - num_recovered AS num_open
FROM losses LEFT JOIN fresh USING (product_id)
WHERE num_lost > 0
GROUP BY product_id, num_lost
