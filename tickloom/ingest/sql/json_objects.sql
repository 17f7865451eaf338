-- Every message with `doc`, its payload if that is a JSON object, and its text type and product.
SELECT *,
    if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS message_type,
    if(json_type(doc, '$.product_id') = 'VARCHAR', doc ->> '$.product_id', NULL) AS product_id
FROM (
    SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM feed_messages
)
