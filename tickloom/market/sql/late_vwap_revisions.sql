SELECT product_id, period, count(*) AS num_trades, count(*) FILTER (late) AS num_late,
    coalesce(weighted_avg(if(late, NULL, price), last_size), 0) AS first_vwap,
    weighted_avg(price, last_size) AS final_vwap, max(received_at) AS settled_at
FROM (SELECT *, received_at >= period + INTERVAL 5 MINUTE AS late FROM {{market/trades}})
GROUP BY ALL
HAVING num_late > 0
