SELECT minute, product_id, sum(total_volume) AS total_volume,
    sum(total_volume_price) AS total_volume_price, sum(num_trades)::BIGINT AS num_trades
FROM minute_increments
GROUP BY ALL
