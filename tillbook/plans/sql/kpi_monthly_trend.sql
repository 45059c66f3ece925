WITH $lines
SELECT order_ym, $rounded_totals FROM lines GROUP BY ALL ORDER BY order_ym NULLS FIRST
