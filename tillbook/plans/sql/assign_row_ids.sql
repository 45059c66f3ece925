WITH $lines
SELECT
    row_number() OVER (
        ORDER BY
            order_date NULLS FIRST, order_id NULLS FIRST, source_row_id NULLS FIRST,
            ship_date NULLS FIRST, ship_mode NULLS FIRST, customer_name NULLS FIRST,
            segment NULLS FIRST, region NULLS FIRST, city NULLS FIRST, category NULLS FIRST,
            sub_category NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST,
            discount NULLS FIRST, sales NULLS FIRST, profit NULLS FIRST
    ) AS row_id,
    $as_doubles
FROM (SELECT * RENAME (row_id AS source_row_id) FROM raw)
