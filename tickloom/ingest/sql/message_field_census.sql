WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY message_type) AS total
    FROM {{ingest/json_objects}}
    WHERE message_type IS NOT NULL
)
SELECT message_type, entry.key AS field, count(*) AS num_present,
    count(*) FILTER (entry.type = 'NULL') AS num_null, max(total) - count(*) AS num_absent,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM typed, json_each(doc) AS entry
GROUP BY ALL
