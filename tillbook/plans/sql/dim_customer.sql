WITH $lines
SELECT customer_name, segment, region, city FROM lines GROUP BY ALL
