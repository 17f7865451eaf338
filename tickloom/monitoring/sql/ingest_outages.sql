WITH silent AS (
    SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run
    FROM {{monitoring/ingest_rate}}
    WHERE num_rows = 0
)
SELECT min(minute) AS outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end,
    count(*) AS num_minutes
FROM silent
GROUP BY run
