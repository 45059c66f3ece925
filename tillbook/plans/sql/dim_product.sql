WITH $lines
SELECT category, sub_category, product_name FROM lines GROUP BY ALL
