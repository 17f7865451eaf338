SELECT time::DATE AS day, product_id, count(*) AS num_rows,
    min(time) AS first_time, max(time) AS last_time,
    min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id
FROM ticker
GROUP BY ALL
