SELECT day, column_name, num_rows, num_nulls, num_nulls = 0 AS passed
FROM (
    UNPIVOT (
        SELECT received_at::DATE AS day, count(*) AS num_rows,
            count(*) - count(COLUMNS(* EXCLUDE (product_id, side, received_at)))
        FROM ticker
        GROUP BY day
    ) ON COLUMNS(* EXCLUDE (day, num_rows)) INTO NAME column_name VALUE num_nulls
)
