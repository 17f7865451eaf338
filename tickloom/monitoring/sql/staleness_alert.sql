WITH minutes AS (
    SELECT min(time) AS earliest,
        unnest(generate_series(date_trunc('minute', min(time)), max(time), INTERVAL 1 MINUTE))
            AS checked_at
    FROM ticker
)
SELECT checked_at, count(sequence) AS num_messages,
    if(count(sequence) < 1, 'firing', 'normal') AS state
FROM minutes LEFT JOIN ticker ON time > checked_at - INTERVAL 1 MINUTE AND time <= checked_at
WHERE checked_at >= earliest
GROUP BY ALL
