SELECT product_id, hour, weighted_avg(price, last_size) AS vwap
FROM {{market/trades}}
GROUP BY ALL
