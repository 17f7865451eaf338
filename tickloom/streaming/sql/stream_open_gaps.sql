SELECT product_id, lag(trade_id) OVER (PARTITION BY product_id ORDER BY trade_id) + 1 AS first_missing,
    trade_id - 1 AS last_missing, last_missing - first_missing + 1 AS num_missing
FROM (FROM ticker UNION ALL FROM ticker_backfill)
WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
QUALIFY num_missing > 0
