WITH merged AS (
    SELECT date_trunc('minute', time) AS minute, product_id, price, last_size
    FROM {{repair/backfill_merge}}
),
original AS (SELECT date_trunc('minute', time) AS minute, product_id, price, last_size FROM ticker)
SELECT minute, product_id,
    coalesce(sum(sign * last_size), 0) AS total_volume,
    coalesce(sum(sign * last_size * price), 0) AS total_volume_price,
    sum(if(last_size > 0, sign, 0))::BIGINT AS num_trades
FROM (
    SELECT *, 1 AS sign FROM (FROM merged EXCEPT ALL FROM original)
    UNION ALL
    SELECT *, -1 FROM (FROM original EXCEPT ALL FROM merged)
)
WHERE minute IS NOT NULL
GROUP BY minute, product_id
