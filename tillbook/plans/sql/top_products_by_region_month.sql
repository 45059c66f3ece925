WITH $lines,
ranked AS (
    SELECT
        region, order_ym, order_year * 12 + order_month AS month_number, product_name,
        sum(sales)::DOUBLE AS revenue,
        (row_number() OVER (
            PARTITION BY region, order_ym ORDER BY sum(sales) DESC, product_name
        ))::INT AS position
    FROM lines
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT r.region, r.order_ym, r.position, r.product_name, r.revenue, p.position AS previous_position
FROM ranked r
LEFT JOIN ranked p
    ON p.region IS NOT DISTINCT FROM r.region
    AND p.product_name = r.product_name
    AND p.month_number = r.month_number - 1
WHERE r.position <= 5
