SELECT *
FROM {{plans/trades_per_minute}}
WHERE minute + INTERVAL 1 MINUTE <= (SELECT max(time) FROM ticker) - INTERVAL 10 MINUTE
