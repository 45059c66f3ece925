WITH $lines
SELECT product_name, segment, count(*) AS line_items, avg(discount) AS usual_discount
FROM lines
WHERE product_name IS NOT NULL AND segment IS NOT NULL AND discount >= 0 AND discount < 1
GROUP BY ALL
