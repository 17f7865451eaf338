WITH hourly AS {{market/hourly_vwap}},
moves AS (
    SELECT later.product_id, later.hour, ln(later.vwap / earlier.vwap) AS move
    FROM hourly AS later JOIN hourly AS earlier
        ON later.product_id = earlier.product_id AND later.hour = earlier.hour + INTERVAL 1 HOUR
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS num_hours,
    if(
        count(*) >= 3 AND least(max(a.move) - min(a.move), max(b.move) - min(b.move)) >= 1e-12,
        corr(a.move, b.move),
        NULL
    ) AS correlation
FROM moves AS a JOIN moves AS b ON a.hour = b.hour AND a.product_id < b.product_id
GROUP BY ALL
