WITH trades AS (SELECT *, max(time) OVER () - INTERVAL 24 HOUR AS cutoff FROM {{market/trades}}),
counted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, cutoff) AS oldest
    FROM trades
    WHERE period >= cutoff AND period < oldest + INTERVAL 24 HOUR
),
grid AS (
    SELECT product_id, oldest + to_minutes(5 * unnest(range(288))) AS period
    FROM (SELECT DISTINCT product_id, oldest FROM counted)
)
SELECT product_id, period AS vwap_period, coalesce(weighted_avg(price, last_size), 0) AS vwap
FROM grid LEFT JOIN counted USING (product_id, period)
GROUP BY ALL
