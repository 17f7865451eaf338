SELECT side, count(*) AS num_rows, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ticker
WHERE side NOT IN ('buy', 'sell')
GROUP BY ALL
