SELECT message_id,
    try_cast(doc ->> '$.sequence' AS BIGINT) AS sequence,
    try_cast(doc ->> '$.trade_id' AS BIGINT) AS trade_id,
    try_cast(doc ->> '$.price' AS DOUBLE) AS price,
    try_cast(doc ->> '$.last_size' AS DOUBLE) AS last_size,
    make_timestamp(epoch_us(try_cast(doc ->> '$.time' AS TIMESTAMPTZ))) AS time,
    doc ->> '$.product_id' AS product_id,
    doc ->> '$.side' AS side,
    try_cast(doc ->> '$.open_24h' AS DOUBLE) AS open_24h,
    try_cast(doc ->> '$.volume_24h' AS DOUBLE) AS volume_24h,
    try_cast(doc ->> '$.low_24h' AS DOUBLE) AS low_24h,
    try_cast(doc ->> '$.high_24h' AS DOUBLE) AS high_24h,
    try_cast(doc ->> '$.volume_30d' AS DOUBLE) AS volume_30d,
    try_cast(doc ->> '$.best_bid' AS DOUBLE) AS best_bid,
    try_cast(doc ->> '$.best_bid_size' AS DOUBLE) AS best_bid_size,
    try_cast(doc ->> '$.best_ask' AS DOUBLE) AS best_ask,
    try_cast(doc ->> '$.best_ask_size' AS DOUBLE) AS best_ask_size
FROM {{ingest/decoded_messages}}
WHERE message_type = 'ticker' AND reason IS NULL
