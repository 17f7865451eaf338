WITH closes AS (
    SELECT product_id, period, last(price ORDER BY time, sequence NULLS FIRST, price) AS price
    FROM {{market/trades}}
    GROUP BY ALL
),
moves AS (
    SELECT later.product_id, later.period::DATE AS day, ln(later.price / earlier.price) AS move
    FROM closes AS later JOIN closes AS earlier
        ON later.product_id = earlier.product_id
        AND later.period = earlier.period + INTERVAL 5 MINUTE
)
SELECT product_id, day, count(*) AS num_returns, sqrt(sum(move * move)) AS volatility,
    max(abs(move)) AS max_move
FROM moves
GROUP BY ALL
