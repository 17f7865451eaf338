SELECT DISTINCT ON (product_id, time) product_id, time,
    sum(last_size) OVER last_day AS seen_volume,
    min(price) OVER last_day AS seen_low, max(price) OVER last_day AS seen_high,
    max(volume_24h) OVER (PARTITION BY product_id, time) AS reported_volume,
    if(reported_volume > 0, seen_volume / reported_volume, NULL) AS coverage
FROM {{market/trades}}
WINDOW last_day AS (
    PARTITION BY product_id ORDER BY epoch_us(time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
QUALIFY time >= min(time) OVER () + INTERVAL 24 HOUR
