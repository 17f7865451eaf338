WITH messages AS {{ingest/decoded_messages}},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY message_id) = 1 AS is_first
    FROM messages
),
stops AS (
    SELECT DISTINCT ON (connection_id) connection_id, message_id AS stop_message_id,
        if(is_first, 'refused', 'failed') AS ending
    FROM ordered
    WHERE reason IS NOT NULL OR (is_first AND message_type IS DISTINCT FROM 'subscriptions')
    ORDER BY connection_id, message_id
)
SELECT connection_id, coalesce(ending, 'completed') AS outcome, stop_message_id,
    count(*) FILTER (message_type = 'ticker' AND (message_id < stop_message_id) IS NOT FALSE)
        AS rows_stored,
    count(*) FILTER (message_id > stop_message_id) AS messages_unread
FROM messages LEFT JOIN stops USING (connection_id)
GROUP BY ALL
