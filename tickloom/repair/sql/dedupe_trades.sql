SELECT DISTINCT ON (product_id, trade_id) *
FROM ticker
WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
ORDER BY received_at DESC, COLUMNS(*) DESC NULLS LAST
