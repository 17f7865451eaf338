WITH clock AS (SELECT max(time) - INTERVAL 24 HOUR AS cutoff FROM ticker HAVING count(time) > 0),
periods AS (
    SELECT cutoff,
        time_bucket(INTERVAL 5 MINUTE, cutoff) + to_minutes(5 * unnest(range(288))) AS vwap_period
    FROM clock
)
SELECT vwap_period, coalesce(sum(price * last_size) / sum(last_size), 0) AS vwap
FROM periods LEFT JOIN ticker
    ON time_bucket(INTERVAL 5 MINUTE, time) = vwap_period
    AND vwap_period >= cutoff AND price > 0 AND last_size > 0
GROUP BY ALL
ORDER BY vwap_period DESC
