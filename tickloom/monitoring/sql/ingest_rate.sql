SELECT minute, count(*) FILTER (last_size > 0) AS num_rows
FROM {{plans/minute_spine}} LEFT JOIN ticker ON date_trunc('minute', time) = minute
GROUP BY ALL
ORDER BY minute DESC
