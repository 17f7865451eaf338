SELECT message_id, connection_id, product_id, trade_id AS last_trade_id,
    max(trade_id) FILTER (message_type = 'ticker')
        OVER (PARTITION BY connection_id, product_id ORDER BY message_id) AS seen_trade_id,
    if(seen_trade_id IS NULL, NULL, greatest(trade_id - seen_trade_id, 0)) AS trades_behind
FROM {{ingest/named_trades}}
QUALIFY message_type = 'heartbeat'
