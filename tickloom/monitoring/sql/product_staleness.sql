WITH messages AS (
    SELECT product_id, time, (SELECT max(time) FROM ticker) AS now
    FROM ticker
    WHERE sequence IS NOT NULL AND time IS NOT NULL
)
SELECT product_id, max(time) AS last_time,
    min(epoch_us(now) - epoch_us(time)) // 1000000 AS silent_seconds,
    count(*) FILTER (time > now - INTERVAL 1 MINUTE) AS recent_messages,
    if(recent_messages < 1, 'firing', 'normal') AS state
FROM products LEFT JOIN messages USING (product_id)
WHERE status = 'online'
GROUP BY product_id
