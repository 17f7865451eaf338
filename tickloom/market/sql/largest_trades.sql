SELECT product_id, day,
    row_number() OVER (
        PARTITION BY product_id, day
        ORDER BY price * last_size DESC, time, trade_id NULLS LAST, price, last_size
    )::INTEGER AS place,
    trade_id, time, price, last_size, price * last_size AS notional
FROM {{market/trades}}
QUALIFY place <= 10
