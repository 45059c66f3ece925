WITH $lines
SELECT region, $rounded_totals, $margin_pct AS margin_pct
FROM lines
GROUP BY ALL
ORDER BY revenue DESC, region NULLS FIRST
