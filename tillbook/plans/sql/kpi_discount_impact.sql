WITH $lines,
banded AS (
    SELECT $discount_band AS discount_band, round(profit_margin * 10000)::HUGEINT AS points, sales
    FROM lines
)
SELECT
    discount_band,
    sign(sum(points)) * ((2 * abs(sum(points)) + count(*)) // (2 * count(*))) / 100
        AS avg_margin_pct,
    round(sum(sales), 2)::DOUBLE AS revenue,
    count(*) AS line_items
FROM banded
GROUP BY ALL
ORDER BY revenue DESC, discount_band
