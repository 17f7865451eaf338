WITH series AS (
    SELECT product_id, period, weighted_avg(price, last_size) AS vwap
    FROM {{market/trades}}
    GROUP BY ALL
)
SELECT *,
    list_reduce(
        list(vwap) OVER (PARTITION BY product_id ORDER BY period),
        lambda average, value: 0.2 * value + 0.8 * average
    ) AS smoothed
FROM series
