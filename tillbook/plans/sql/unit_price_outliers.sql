WITH $lines,
prices AS (
    SELECT row_id, order_id, product_name, sales::DOUBLE / quantity / (1 - discount) AS unit_price
    FROM lines
    WHERE product_name IS NOT NULL AND discount >= 0 AND discount < 1
)
SELECT *, median(unit_price) OVER (PARTITION BY product_name) AS median_price
FROM prices
QUALIFY count(*) OVER (PARTITION BY product_name) >= 5
    AND (unit_price > 3 * median_price OR unit_price < median_price / 3)
