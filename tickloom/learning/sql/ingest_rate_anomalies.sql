WITH rate AS (
    SELECT *, hour(minute) AS hour, row_number() OVER (ORDER BY minute DESC) <= 1440 AS scored
    FROM {{monitoring/ingest_rate}}
),
centres AS (
    SELECT hour, quantile_disc(num_rows, 0.5) AS expected FROM rate WHERE NOT scored GROUP BY ALL
),
norms AS (
    SELECT hour, expected, quantile_disc(abs(num_rows - expected), 0.5) AS deviation
    FROM rate JOIN centres USING (hour)
    WHERE NOT scored
    GROUP BY ALL
)
SELECT minute, num_rows, expected, deviation,
    abs(num_rows - expected) > 5 * greatest(deviation, 1) AS is_anomaly
FROM rate LEFT JOIN norms USING (hour)
WHERE scored
