WITH $lines,
products AS (
    SELECT
        category, product_name,
        sum(quantity) FILTER (order_year = 2024) AS q0, sum(sales) FILTER (order_year = 2024) AS r0,
        sum(quantity) FILTER (order_year = 2025) AS q1, sum(sales) FILTER (order_year = 2025) AS r1
    FROM lines
    WHERE order_year IN (2024, 2025)
    GROUP BY ALL
),
categories AS (
    SELECT
        category,
        coalesce(sum(r1), 0) - coalesce(sum(r0), 0) AS change,
        sum((r1 / q1 - r0 / q0) * q1) AS price_effect,
        sum(r0 / q0 * q1) AS at_old_prices,
        sum(q0) FILTER (q1 IS NOT NULL) AS old_units,
        sum(q1) FILTER (q0 IS NOT NULL) AS new_units,
        sum(r0) FILTER (q1 IS NOT NULL)::DOUBLE AS old_sales,
        sum(r1) FILTER (q0 IS NULL) AS gained,
        sum(r0) FILTER (q1 IS NULL) AS lost
    FROM products
    GROUP BY ALL
)
SELECT
    category,
    change::DOUBLE AS revenue_change,
    coalesce(price_effect, 0) AS price_effect,
    coalesce((new_units - old_units) * old_sales / old_units, 0) AS volume_effect,
    coalesce(at_old_prices - new_units * old_sales / old_units, 0) AS mix_effect,
    coalesce(gained, 0)::DOUBLE AS new_revenue,
    coalesce(lost, 0)::DOUBLE AS lost_revenue
FROM categories
