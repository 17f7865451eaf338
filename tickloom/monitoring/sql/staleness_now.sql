SELECT checked_at, count(sequence) AS num_messages,
    if(count(sequence) < 1, 'firing', 'normal') AS state
FROM (SELECT max(time) AS checked_at FROM ticker)
LEFT JOIN ticker ON time > checked_at - INTERVAL 1 MINUTE AND time <= checked_at
GROUP BY ALL
