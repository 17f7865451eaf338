SELECT * FROM {{plans/trades_per_minute}}
