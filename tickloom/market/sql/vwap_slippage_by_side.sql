WITH trades AS {{market/trades}},
benchmarks AS (
    SELECT product_id, period, weighted_avg(price, last_size) AS benchmark FROM trades GROUP BY ALL
)
SELECT product_id, day, side, count(*) AS num_trades, sum(last_size) AS volume,
    weighted_avg(price, last_size) AS paid_price,
    weighted_avg(benchmark, last_size) AS benchmark_price,
    paid_price / benchmark_price AS price_ratio
FROM trades JOIN benchmarks USING (product_id, period)
WHERE side IN ('buy', 'sell')
GROUP BY product_id, day, side
