WITH winners AS (
    SELECT DISTINCT ON (product_id, trade_id) *
    FROM ticker_backfill
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
    ORDER BY received_at DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT *, 'kept' AS action FROM ticker ANTI JOIN winners USING (product_id, trade_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN ticker USING (product_id, trade_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN ticker USING (product_id, trade_id)
