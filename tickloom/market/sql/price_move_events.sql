WITH RECURSIVE ordered AS (
    SELECT product_id, time, price,
        row_number() OVER (PARTITION BY product_id ORDER BY time, sequence NULLS FIRST, price) AS place
    FROM {{market/trades}}
),
anchors AS (
    SELECT *, 0::BIGINT AS event_no, NULL::DOUBLE AS anchor_price FROM ordered WHERE place = 1
    UNION ALL
    SELECT ordered.*, event_no + 1, anchors.price
    FROM anchors JOIN ordered USING (product_id)
    WHERE ordered.place > anchors.place AND (
        ordered.price >= anchors.price * 1.01::DOUBLE OR ordered.price <= anchors.price * 0.99::DOUBLE
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ordered.place) = 1
)
SELECT product_id, event_no, time, price, anchor_price,
    if(price > anchor_price, 'up', 'down') AS direction
FROM anchors
WHERE event_no > 0
