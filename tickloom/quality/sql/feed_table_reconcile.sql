SELECT product_id, count(*) AS num_trades,
    count(*) FILTER (matched) AS num_matched,
    count(*) FILTER (found AND NOT matched) AS num_differing,
    count(*) FILTER (NOT found) AS num_missing
FROM (
    SELECT product_id, trade_id, count(ticker.received_at) > 0 AS found,
        found AND bool_or(
            feed.price IS NOT DISTINCT FROM ticker.price
            AND feed.last_size IS NOT DISTINCT FROM ticker.last_size
        ) AS matched
    FROM {{ingest/listen_to_table}} AS feed LEFT JOIN ticker USING (product_id, trade_id)
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY product_id, trade_id
)
GROUP BY product_id
