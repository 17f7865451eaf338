WITH sized AS (
    SELECT *, (last_size::DECIMAL(28, 8) * 100000000)::HUGEINT AS units FROM {{market/trades}}
),
placed AS (
    SELECT *,
        sum(units) OVER (
            PARTITION BY product_id, day ORDER BY time, sequence NULLS FIRST, price, last_size
            ROWS UNBOUNDED PRECEDING
        ) - units AS earlier,
        sum(units) OVER (PARTITION BY product_id, day) AS total
    FROM sized
    WHERE units > 0
)
SELECT product_id, day, (50 * earlier // total)::INTEGER AS bar,
    min(time) AS first_time, max(time) AS last_time, count(*) AS num_trades,
    sum(units) / 1e8 AS volume, weighted_avg(price, units::DOUBLE) AS vwap
FROM placed
GROUP BY ALL
