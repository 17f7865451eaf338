WITH messages AS (
    SELECT *,
        max(message_id) FILTER (message_type = 'snapshot')
            OVER (PARTITION BY connection_id, product_id) AS last_snapshot
    FROM {{ingest/json_objects}}
    WHERE product_id IS NOT NULL AND message_type IN ('snapshot', 'l2update')
),
lists AS (
    SELECT *, unnest(if(message_type = 'snapshot', ['bids', 'asks'], ['changes'])) AS name
    FROM messages
    WHERE last_snapshot IS NULL OR message_id >= last_snapshot
),
entries AS (
    SELECT connection_id, product_id, message_id, item.id AS place,
        CASE name WHEN 'bids' THEN ['buy'] WHEN 'asks' THEN ['sell'] ELSE [] END
            || json_extract_string(item.value, '$[*]') AS parts
    FROM lists, json_each(json_extract(doc, name)) AS item
),
changes AS (
    SELECT DISTINCT ON (connection_id, product_id, side, price) connection_id, product_id,
        parts[1] AS side, try_cast(parts[2] AS DOUBLE) AS price,
        try_cast(parts[3] AS DOUBLE) AS size, message_id
    FROM entries
    WHERE side IN ('buy', 'sell') AND price >= 0 AND size >= 0 AND isfinite(price + size)
    ORDER BY message_id DESC, place DESC
)
SELECT * FROM changes WHERE size > 0
