WITH gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY product_id ORDER BY time) AS gap
    FROM {{market/trades}}
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY product_id ORDER BY time)
            AS burst
    FROM gaps
)
SELECT product_id, min(time) AS first_time, max(time) AS last_time, count(*) AS num_trades,
    sum(last_size) AS total_volume, weighted_avg(price, last_size) AS vwap
FROM numbered
GROUP BY product_id, burst
