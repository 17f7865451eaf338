WITH connections AS (
    SELECT listener_id, connection_id, min(received_at) AS opened, max(received_at) AS closed
    FROM feed_messages
    GROUP BY ALL
)
SELECT listener_id, max(earlier.closed) AS down_from, later.opened AS down_until,
    epoch_us(down_until) - epoch_us(down_from) AS down_us
FROM connections AS later JOIN connections AS earlier USING (listener_id)
WHERE earlier.opened < later.opened
GROUP BY listener_id, later.opened
HAVING down_us > 0
