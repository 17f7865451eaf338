SELECT * FROM {{plans/vwap_5_minute}}
