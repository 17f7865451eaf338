SELECT minute, num_rows AS num_trades FROM {{monitoring/ingest_rate}} ORDER BY minute DESC
