SELECT listener_id, date_trunc('hour', received_at) AS hour, count(*) AS num_messages,
    count(ticks.message_id) AS num_ticks,
    count(reason) AS num_rejected,
    count(*) FILTER (message_type = 'error') AS num_errors,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    max(epoch_us(received_at) - epoch_us(ticks.time)) AS max_delay_us
FROM {{ingest/decoded_messages}} AS messages
LEFT JOIN {{ingest/listen_to_table}} AS ticks ON ticks.message_id = messages.message_id
GROUP BY ALL
