WITH ids AS (
    SELECT product_id, trade_id, min(time) AS earliest, max(time) AS latest
    FROM ticker
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, lag(trade_id) OVER by_id + 1 AS first_missing, trade_id - 1 AS last_missing,
    last_missing - first_missing + 1 AS num_missing,
    lag(latest) OVER by_id AS time_before, earliest AS time_after
FROM ids
WINDOW by_id AS (PARTITION BY product_id ORDER BY trade_id)
QUALIFY num_missing > 0
