SELECT listener_id, count(*) AS num_messages, count(DISTINCT connection_id) AS num_connections,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM feed_messages
GROUP BY ALL
