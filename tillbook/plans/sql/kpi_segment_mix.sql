WITH $lines,
total AS (SELECT (sum(sales) * 10000)::HUGEINT AS whole FROM lines)
SELECT
    segment,
    round(sum(sales), 2)::DOUBLE AS revenue,
    ((sum(sales) * 10000)::HUGEINT * 2000 + (FROM total)) // (2 * (FROM total)) / 10
        AS pct_of_revenue
FROM lines
GROUP BY segment
ORDER BY revenue DESC, segment NULLS FIRST
