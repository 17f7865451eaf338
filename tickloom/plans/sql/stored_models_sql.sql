WITH days AS (
    SELECT minute::DATE AS day, count(*) AS num_intervals,
        count(*) FILTER (num_trades = 0) AS empty_intervals, sum(num_trades)::BIGINT AS num_trades,
        if(sum(total_volume) > 0, sum(total_volume_price) / sum(total_volume), 0) AS vwap
    FROM {{plans/vwap_5_minute}}
    GROUP BY day
),
peaks AS (
    SELECT DISTINCT ON (day) minute::DATE AS day, minute AS peak_minute, num_trades AS peak_trades
    FROM {{plans/trades_per_minute}}
    ORDER BY num_trades DESC, minute
)
SELECT * FROM days LEFT JOIN peaks USING (day)
