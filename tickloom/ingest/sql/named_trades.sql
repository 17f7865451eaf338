-- The messages that name a product and a sound trade id.
SELECT message_id, listener_id, connection_id, received_at, message_type, product_id,
    if(regexp_full_match(text, '[0-9]+'), try_cast(text AS BIGINT), NULL) AS trade_id
FROM (
    SELECT *, doc ->> if(message_type = 'heartbeat', '$.last_trade_id', '$.trade_id') AS text
    FROM {{ingest/json_objects}}
)
WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
