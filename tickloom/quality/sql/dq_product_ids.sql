SELECT product_id,
    if(regexp_full_match(product_id, '[A-Z]+-[A-Z]+'), 'unlisted', 'malformed') AS problem,
    count(*) AS num_rows
FROM ticker
WHERE product_id IS NOT NULL
    AND (problem = 'malformed' OR product_id NOT IN (SELECT product_id FROM products))
GROUP BY ALL
