SELECT message_id, listener_id,
    CASE
        WHEN message_type IN ('ticker', 'heartbeat') THEN message_type
        WHEN message_type = 'match' THEN 'matches'
        WHEN message_type IN ('snapshot', 'l2update') THEN 'level2'
        WHEN message_type IN ('received', 'open', 'done') THEN 'full'
    END AS channel,
    product_id
FROM {{ingest/json_objects}} JOIN listeners USING (listener_id)
WHERE list_contains(channels, channel) AND list_contains(product_ids, product_id)
