SELECT unnest(range(earliest, latest, INTERVAL 1 MINUTE)) AS minute, 0::BIGINT AS num_trades
FROM (
    SELECT date_trunc('minute', min(time)) AS earliest, date_trunc('minute', max(time)) AS latest
    FROM ticker
)
