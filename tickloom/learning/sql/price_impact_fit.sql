WITH points AS (
    SELECT product_id, count(*) FILTER (side = 'buy') - count(*) FILTER (side = 'sell') AS x,
        last(mid ORDER BY time, sequence NULLS FIRST, mid)
            / first(mid ORDER BY time, sequence NULLS FIRST, mid) AS y
    FROM (SELECT *, (best_bid + best_ask) / 2 AS mid FROM ticker)
    WHERE product_id IS NOT NULL AND time IS NOT NULL AND last_size > 0
        AND 0 < best_bid AND best_bid <= best_ask AND side IN ('buy', 'sell')
    GROUP BY product_id, time_bucket(INTERVAL 5 MINUTE, time)
    HAVING count(DISTINCT time) >= 2
)
SELECT product_id, count(*) AS num_points,
    if(abs(regr_slope(y, x)) < 1e-12, 0, regr_slope(y, x)) AS slope,
    regr_intercept(y, x) AS intercept
FROM points
GROUP BY ALL
HAVING count(*) >= 5 AND count(DISTINCT x) >= 2
