WITH trades AS {{market/trades}},
recovered AS (
    SELECT DISTINCT ON (product_id, trade_id) *, true AS is_recovered
    FROM ticker_backfill ANTI JOIN trades USING (product_id, trade_id)
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL AND time IS NOT NULL
        AND price > 0 AND last_size > 0
    ORDER BY received_at DESC, time DESC, price DESC, last_size DESC
)
SELECT product_id, time_bucket(INTERVAL 5 MINUTE, time) AS period,
    count(is_recovered) AS num_recovered,
    coalesce(weighted_avg(if(is_recovered, NULL, price), last_size), 0) AS vwap_before,
    weighted_avg(price, last_size) AS vwap_after
FROM (FROM trades UNION ALL BY NAME FROM recovered)
GROUP BY 1, 2
HAVING num_recovered > 0
