WITH $lines
SELECT category, sub_category, $rounded_totals, sum(quantity)::BIGINT AS units_sold
FROM lines
GROUP BY ALL
ORDER BY revenue DESC, category NULLS FIRST, sub_category NULLS FIRST
