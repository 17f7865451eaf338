WITH delays AS (
    SELECT *, date_trunc('hour', received_at) AS hour, epoch_us(received_at) - epoch_us(time) AS delay
    FROM ticker
    WHERE time IS NOT NULL
)
SELECT hour, count(*) AS num_rows, count(*) FILTER (delay < 0) AS num_early,
    count(*) FILTER (received_at >= date_trunc('minute', time) + INTERVAL 1 MINUTE) AS num_late,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM delays
GROUP BY hour
