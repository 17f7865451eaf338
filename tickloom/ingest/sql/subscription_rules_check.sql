WITH product_entries AS (SELECT listener_id, unnest(product_ids) AS entry FROM listeners),
channel_entries AS (SELECT listener_id, unnest(channels) AS entry FROM listeners)
SELECT listener_id, 'bad_url' AS rule FROM listeners
WHERE (starts_with(wss_url, 'ws://') OR starts_with(wss_url, 'wss://')) IS NOT TRUE
UNION
SELECT listener_id, 'no_products' FROM listeners ANTI JOIN product_entries USING (listener_id)
UNION
SELECT listener_id, 'no_channels' FROM listeners ANTI JOIN channel_entries USING (listener_id)
UNION
SELECT listener_id, 'repeated_product' FROM product_entries
GROUP BY listener_id, entry HAVING count(entry) > 1
UNION
SELECT listener_id, 'repeated_channel' FROM channel_entries
GROUP BY listener_id, entry HAVING count(entry) > 1
UNION
SELECT listener_id, 'bad_product' FROM product_entries
WHERE regexp_full_match(entry, '[A-Z]+-[A-Z]+') IS NOT TRUE
UNION
SELECT listener_id, 'bad_channel' FROM channel_entries
WHERE (entry IN ('ticker', 'level2', 'matches', 'full', 'heartbeat')) IS NOT TRUE
