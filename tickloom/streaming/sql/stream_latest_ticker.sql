SELECT DISTINCT ON (product_id) *
FROM ticker
WHERE product_id IS NOT NULL AND time IS NOT NULL
ORDER BY time DESC, sequence DESC NULLS LAST, received_at DESC, COLUMNS(*) DESC NULLS LAST
