WITH $lines,
alike AS (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, count(DISTINCT row_id) AS entries
    FROM lines
    WHERE row_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id, order_date, customer_name, product_name, sales::DOUBLE AS sales, first_row_id,
    entries, (sales::DECIMAL(28, 4) * (entries - 1))::DOUBLE AS excess_revenue
FROM alike
WHERE entries >= 2
