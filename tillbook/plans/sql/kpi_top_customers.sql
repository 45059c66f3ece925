WITH $lines
SELECT customer_name, segment, $rounded_totals, count(DISTINCT order_id) AS orders
FROM lines
GROUP BY ALL
ORDER BY revenue DESC, customer_name NULLS FIRST, segment NULLS FIRST
LIMIT 10
