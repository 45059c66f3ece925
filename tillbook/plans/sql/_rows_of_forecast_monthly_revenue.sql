WITH $lines,
wanted AS (
    SELECT DISTINCT
        region, sub_category, printf('2025-%02d', unnest(range(7, 13))) AS order_ym
    FROM lines
    WHERE order_date < DATE '2025-07-01' AND region IS NOT NULL AND sub_category IS NOT NULL
)
SELECT region, sub_category, order_ym, coalesce(sum(sales), 0)::DOUBLE AS actual_revenue
FROM wanted LEFT JOIN lines USING (region, sub_category, order_ym)
GROUP BY ALL
