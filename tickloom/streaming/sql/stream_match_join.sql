WITH messages AS {{ingest/named_trades}}
SELECT DISTINCT ON (matches.message_id) matches.message_id, matches.product_id, matches.trade_id,
    ticks.message_id AS tick_message_id,
    epoch_us(ticks.received_at) - epoch_us(matches.received_at) AS lag_us
FROM (FROM messages WHERE message_type = 'match') AS matches
LEFT JOIN (FROM messages WHERE message_type = 'ticker') AS ticks
    ON matches.listener_id = ticks.listener_id
    AND matches.product_id = ticks.product_id
    AND matches.trade_id = ticks.trade_id
    AND abs(epoch_us(ticks.received_at) - epoch_us(matches.received_at)) <= 60000000
ORDER BY tick_message_id
