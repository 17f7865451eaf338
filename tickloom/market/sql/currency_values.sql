WITH RECURSIVE rates AS (
    SELECT product_id, base_currency, quote_currency, weighted_avg(price, last_size) AS rate
    FROM {{market/trades}} JOIN products USING (product_id)
    GROUP BY ALL
),
links AS (
    SELECT product_id, base_currency AS far, quote_currency AS near, rate AS factor FROM rates
    UNION ALL
    SELECT product_id, quote_currency, base_currency, 1 / rate FROM rates
),
reached (currency, hops, via_product, home_value) USING KEY (currency) AS (
    SELECT 'ZUD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT far, min(hops) + 1, min(product_id), arg_min(home_value * factor, product_id)
    FROM reached JOIN links ON near = currency
    WHERE far NOT IN (SELECT currency FROM recurring.reached)
    GROUP BY far
)
SELECT *
FROM (SELECT DISTINCT unnest([base_currency, quote_currency]) AS currency FROM products)
LEFT JOIN reached USING (currency)
