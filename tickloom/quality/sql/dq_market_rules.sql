WITH tested AS (
    SELECT product_id,
        unnest(['bad_price', 'bad_size', 'crossed_quote', 'outside_range', 'volume_order']) AS rule,
        unnest([
            price <= 0, last_size <= 0, best_bid > best_ask, price < low_24h OR price > high_24h,
            volume_24h > volume_30d
        ]) AS broken
    FROM ticker
    WHERE product_id IS NOT NULL
)
SELECT product_id, rule, count(*) FILTER (broken) AS num_broken, count(*) AS num_rows
FROM tested
GROUP BY ALL
HAVING num_broken > 0
