SELECT product_id, trade_id, time, price,
    quantile_disc(price, 0.5) OVER (PARTITION BY product_id, hour) AS median_price
FROM {{market/trades}}
QUALIFY price > 1.05::DOUBLE * median_price OR price < 0.95::DOUBLE * median_price
