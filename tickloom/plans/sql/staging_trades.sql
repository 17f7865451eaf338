SELECT sequence AS sequence_id, trade_id, price, last_size, time AS trade_time, product_id, side,
    COLUMNS('_(24h|30d)$'), COLUMNS('^best_(bid|ask)$'), COLUMNS('^best_.*_size$')
FROM ticker
