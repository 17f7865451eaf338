WITH RECURSIVE remaining AS (
    SELECT product_id, hour, price, last_size, 0 AS rounds,
        count(*) OVER (PARTITION BY product_id, hour) AS num_trades
    FROM {{market/trades}}
    UNION ALL
    SELECT product_id, hour, price, last_size, rounds + 1, num_trades
    FROM (
        SELECT *,
            abs(price - avg(price) OVER peers) > 3 * stddev_samp(price) OVER peers
                AND min(price) OVER peers < max(price) OVER peers AS outlying
        FROM remaining
        WINDOW peers AS (PARTITION BY product_id, hour)
    )
    QUALIFY NOT outlying AND bool_or(outlying) OVER (PARTITION BY product_id, hour)
)
SELECT product_id, hour, count(*) AS num_kept, num_trades - count(*) AS num_removed, rounds,
    weighted_avg(price, last_size) AS clipped_vwap
FROM remaining
GROUP BY product_id, hour, rounds, num_trades
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id, hour)
