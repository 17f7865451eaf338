SELECT product_id, day, count(*) AS num_trades,
    count(*) FILTER (price < best_bid OR price > best_ask) AS num_outside,
    weighted_avg(1e4 * (best_ask - best_bid) / mid, last_size) AS quoted_bps,
    weighted_avg(2e4 * abs(price - mid) / mid, last_size) AS effective_bps
FROM (SELECT *, (best_bid + best_ask) / 2 AS mid FROM {{market/trades}})
WHERE 0 < best_bid AND best_bid <= best_ask
GROUP BY product_id, day
