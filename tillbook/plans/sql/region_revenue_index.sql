WITH $lines,
regions AS (SELECT region, (round(sum(sales), 2) * 100)::HUGEINT AS cents FROM lines GROUP BY ALL)
SELECT
    region,
    cents / 100 AS revenue,
    ((200 * cents + max(cents) OVER ()) // nullif(2 * max(cents) OVER (), 0))::INT AS pct_of_max
FROM regions
ORDER BY revenue DESC, region NULLS FIRST
