WITH messages AS (
    SELECT product_id, time, max(time) OVER () AS now
    FROM ticker
    WHERE product_id IS NOT NULL AND sequence IS NOT NULL AND time IS NOT NULL
),
minutes AS (
    SELECT product_id,
        unnest(generate_series(date_trunc('minute', min(time)), max(now), INTERVAL 1 MINUTE))
            AS checked_at
    FROM messages
    GROUP BY product_id
)
SELECT minutes.*, if(time > checked_at - INTERVAL 1 MINUTE, 'normal', 'firing') AS state
FROM minutes ASOF JOIN messages ON minutes.product_id = messages.product_id AND checked_at >= time
QUALIFY state <> lag(state) OVER (PARTITION BY minutes.product_id ORDER BY checked_at)
