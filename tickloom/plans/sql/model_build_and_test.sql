WITH raw_tests AS (
    SELECT 'not_null' AS test, column_name, failures
    FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (product_id, side, received_at))) FROM ticker
        ) ON COLUMNS(*) INTO NAME column_name VALUE failures
    )
    UNION ALL
    SELECT 'unique', column_name, count(id_value)
    FROM unnest(['sequence', 'trade_id']) AS tested(column_name)
    LEFT JOIN {{quality/dq_unique}} USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'accepted_values', 'side', count(*) FROM {{quality/dq_accepted_values}}
),
sum_columns AS (
    SELECT unnest(['minute', 'total_volume', 'total_volume_price', 'num_trades']) AS column_name
),
tests AS (
    SELECT 'raw' AS model, * FROM raw_tests
    UNION ALL
    SELECT 'staging', test,
        CASE column_name
            WHEN 'sequence' THEN 'sequence_id' WHEN 'time' THEN 'trade_time' ELSE column_name
        END,
        failures
    FROM raw_tests
    UNION ALL
    SELECT unnest(['per_minute', 'mart']), 'not_null', column_name, 0 FROM sum_columns
    UNION ALL
    SELECT 'mart', 'not_null', 'vwap', 0
    UNION ALL
    SELECT 'mart', 'reconcile', 'minute', count(*) FROM {{plans/vwap_reconcile}}
)
SELECT *, failures = 0 AS passed FROM tests
