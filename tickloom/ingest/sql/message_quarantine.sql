SELECT message_id, reason, bad_fields, payload
FROM {{ingest/decoded_messages}}
WHERE reason IS NOT NULL
