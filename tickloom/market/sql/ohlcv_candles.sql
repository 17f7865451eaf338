SELECT product_id, minute,
    first(price ORDER BY time, sequence NULLS FIRST, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY time, sequence NULLS FIRST, price) AS close_price,
    sum(last_size) AS volume,
    coalesce(sum(last_size) FILTER (side = 'buy'), 0) AS buy_volume,
    coalesce(sum(last_size) FILTER (side = 'sell'), 0) AS sell_volume,
    weighted_avg(price, last_size) AS vwap, count(*) AS num_trades
FROM {{market/trades}}
GROUP BY ALL
