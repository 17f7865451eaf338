WITH known AS (
    SELECT product_id, period AS source_period, weighted_avg(price, last_size) AS vwap,
        count(*) AS trades, max(period) OVER () AS latest
    FROM {{market/trades}} SEMI JOIN products USING (product_id)
    GROUP BY product_id, period
),
grid AS (
    SELECT product_id,
        unnest(generate_series(min(source_period), max(latest), INTERVAL 5 MINUTE)) AS period
    FROM known
    GROUP BY product_id
)
SELECT grid.*, source_period, vwap, if(period = source_period, trades, 0) AS num_trades
FROM grid ASOF JOIN known ON grid.product_id = known.product_id AND period >= source_period
