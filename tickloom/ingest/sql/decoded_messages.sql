-- Every message with the reason, if any, for which typed ingestion rejects it.
WITH messages AS {{ingest/json_objects}},
fields AS (
    SELECT message_id, field, json_extract_string(doc, '$.' || field) AS text
    FROM messages, unnest([
        'sequence', 'trade_id', 'price', 'last_size', 'time', 'open_24h', 'volume_24h', 'low_24h',
        'high_24h', 'volume_30d', 'best_bid', 'best_bid_size', 'best_ask', 'best_ask_size'
    ]) AS names(field)
    WHERE message_type = 'ticker'
),
faults AS (
    SELECT message_id, string_agg(field, ',' ORDER BY field) AS bad_fields
    FROM fields
    WHERE text IS NOT NULL AND CASE
        WHEN field IN ('sequence', 'trade_id')
            THEN regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field = 'time'
            THEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE))
    END IS NOT TRUE
    GROUP BY message_id
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN message_type IS NULL THEN 'no_type'
        WHEN bad_fields IS NOT NULL THEN 'bad_field'
    END AS reason
FROM messages LEFT JOIN faults USING (message_id)
