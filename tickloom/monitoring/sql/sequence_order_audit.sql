WITH compared AS (
    SELECT product_id, sequence,
        sequence - lag(sequence) OVER (PARTITION BY product_id ORDER BY sequence) AS step,
        max(sequence) OVER (
            PARTITION BY product_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS highest_before
    FROM ticker
    WHERE product_id IS NOT NULL AND sequence IS NOT NULL
)
SELECT product_id, count(*) AS num_rows, count(*) - count(DISTINCT sequence) AS num_repeats,
    nullif(max(step), 0) AS max_step,
    count(*) FILTER (sequence < highest_before) AS num_out_of_order
FROM compared
GROUP BY ALL
