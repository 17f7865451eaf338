WITH spans AS (
    SELECT *, lead(time) OVER (PARTITION BY product_id ORDER BY time) AS ending
    FROM {{market/quotes}}
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', time), ending, INTERVAL 1 HOUR)) AS hour FROM spans
),
pieces AS (
    SELECT *,
        epoch_us(least(ending, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(time, hour)) AS held
    FROM hours
)
SELECT product_id, hour, sum(held)::BIGINT AS covered_us,
    weighted_avg(mid, held) AS mean_mid, weighted_avg(spread, held) AS mean_spread
FROM pieces
GROUP BY ALL
