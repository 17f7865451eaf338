WITH hourly AS {{market/hourly_vwap}}
SELECT own.product_id, own.hour, own.vwap AS direct_vwap,
    base_leg.vwap / quote_leg.vwap AS implied_vwap, direct_vwap / implied_vwap AS ratio
FROM products
JOIN hourly AS own ON own.product_id = products.product_id
JOIN hourly AS base_leg
    ON base_leg.product_id = base_currency || '-ZUD' AND base_leg.hour = own.hour
JOIN hourly AS quote_leg
    ON quote_leg.product_id = quote_currency || '-ZUD' AND quote_leg.hour = own.hour
WHERE quote_currency <> 'ZUD'
