WITH listed AS (SELECT * FROM {{market/trades}} JOIN products USING (product_id)),
rates AS (
    SELECT DISTINCT ON (base_currency, time) base_currency AS currency, time, price AS rate
    FROM listed
    WHERE quote_currency = 'ZUD'
    ORDER BY sequence DESC NULLS LAST, price DESC
),
priced AS (
    SELECT listed.*, if(quote_currency = 'ZUD', 1, rate) AS rate
    FROM listed ASOF LEFT JOIN rates ON quote_currency = currency AND listed.time >= rates.time
)
SELECT product_id, day, count(*) AS num_trades, count(*) - count(rate) AS num_unpriced,
    sum(price * last_size * rate) AS home_turnover
FROM priced
GROUP BY ALL
