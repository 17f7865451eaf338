WITH sums AS (
    SELECT product_id,
        (epoch_us((SELECT max(time) FROM ticker)) - epoch_us(time)) // 86400000000 AS days_back,
        count(*) AS trades, sum(price * last_size) AS turnover, weighted_avg(price, last_size) AS vwap
    FROM {{market/trades}}
    GROUP BY 1, 2
)
SELECT product_id, quote_currency, recent.trades AS num_trades,
    coalesce(former.trades, 0) AS prior_trades, recent.turnover,
    recent.turnover / sum(recent.turnover) OVER (PARTITION BY quote_currency) AS turnover_share,
    recent.vwap, recent.vwap / former.vwap AS vwap_ratio,
    rank() OVER (ORDER BY recent.trades DESC)::INTEGER AS activity_rank
FROM products
JOIN (FROM sums WHERE days_back = 0) AS recent USING (product_id)
LEFT JOIN (FROM sums WHERE days_back = 1) AS former USING (product_id)
