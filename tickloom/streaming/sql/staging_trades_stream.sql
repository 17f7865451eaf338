SELECT * FROM {{plans/staging_trades}}
