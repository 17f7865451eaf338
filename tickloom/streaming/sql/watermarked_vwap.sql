SELECT *
FROM {{plans/vwap_5_minute}} SEMI JOIN ticker ON time_bucket(INTERVAL 5 MINUTE, time) = minute
WHERE minute + INTERVAL 5 MINUTE <= (SELECT max(time) FROM ticker) - INTERVAL 10 MINUTE
