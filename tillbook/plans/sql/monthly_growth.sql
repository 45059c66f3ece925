WITH $lines,
monthly AS (
    SELECT
        region, category, order_ym, order_year, order_year * 12 + order_month AS month_number,
        sum(sales) AS revenue
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.region, m.category, m.order_ym, m.revenue::DOUBLE AS revenue,
    m.revenue / sum(o.revenue) FILTER (o.month_number = m.month_number - 1) - 1 AS mom_growth,
    m.revenue / sum(o.revenue) FILTER (o.month_number = m.month_number - 12) - 1 AS yoy_growth,
    sum(o.revenue) FILTER (o.order_year = m.order_year)::DOUBLE AS ytd_revenue
FROM monthly m
JOIN monthly o
    ON o.region IS NOT DISTINCT FROM m.region
    AND o.category IS NOT DISTINCT FROM m.category
    AND o.month_number <= m.month_number
GROUP BY m.region, m.category, m.order_ym, m.revenue
