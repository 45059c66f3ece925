WITH $lines
SELECT order_year, segment, $measures FROM lines GROUP BY ALL
