WITH targets AS (
    SELECT *, time + to_minutes(horizon_minutes) AS target
    FROM (SELECT *, unnest([1, 5]) AS horizon_minutes FROM {{market/trades}})
    WHERE side IN ('buy', 'sell')
),
marked AS (
    SELECT targets.*, if(quotes.time > targets.time, mid, NULL) AS mark
    FROM targets ASOF LEFT JOIN {{market/quotes}} AS quotes
        ON targets.product_id = quotes.product_id AND target >= quotes.time
)
SELECT product_id, side, horizon_minutes, count(*) AS num_trades, count(mark) AS num_marked,
    sum(last_size * mark / price) / sum(last_size) FILTER (mark IS NOT NULL) AS mean_ratio
FROM marked
GROUP BY ALL
