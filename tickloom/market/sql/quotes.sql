-- The quote that counts for each product and time.
SELECT DISTINCT ON (product_id, time) product_id, time,
    (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread
FROM ticker
WHERE product_id IS NOT NULL AND time IS NOT NULL AND 0 < best_bid AND best_bid <= best_ask
ORDER BY sequence DESC NULLS LAST, best_bid DESC, best_ask DESC
