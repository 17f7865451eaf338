SELECT connection_id, product_id, best_bid, best_ask,
    count(*) FILTER (side = 'buy') AS bid_levels,
    count(*) FILTER (side = 'sell') AS ask_levels,
    sum(if(side = 'buy' AND price >= best_bid * (1 - 1e-3), size, 0)) AS bid_depth,
    sum(if(side = 'sell' AND price <= best_ask * (1 + 1e-3), size, 0)) AS ask_depth,
    (best_bid > best_ask) IS TRUE AS crossed
FROM (
    SELECT *,
        max(price) FILTER (side = 'buy') OVER book AS best_bid,
        min(price) FILTER (side = 'sell') OVER book AS best_ask
    FROM {{streaming/stream_order_book}}
    WINDOW book AS (PARTITION BY connection_id, product_id)
)
GROUP BY connection_id, product_id, best_bid, best_ask
