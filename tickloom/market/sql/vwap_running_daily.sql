SELECT DISTINCT ON (product_id, time) product_id, time, count(*) OVER today AS num_trades,
    sum(last_size) OVER today AS running_volume,
    sum(price * last_size) OVER today / running_volume AS running_vwap
FROM {{market/trades}}
WINDOW today AS (PARTITION BY product_id, day ORDER BY time)
