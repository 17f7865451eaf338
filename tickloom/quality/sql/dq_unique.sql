SELECT column_name, id_value, count(*) AS num_rows, count(DISTINCT product_id) AS num_products
FROM (UNPIVOT ticker ON sequence, trade_id INTO NAME column_name VALUE id_value)
GROUP BY ALL
HAVING count(*) > 1
