WITH $records,
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY
            row_id, order_id, order_date, ship_date, ship_mode, customer_name, segment, region,
            city, category, sub_category, product_name, quantity, discount, sales, profit, memo
        ORDER BY file_name, line_no
    ) AS occurrence
    FROM records
)
SELECT file_name, line_no, line_text, 'malformed' AS reason FROM judged WHERE NOT well_formed
UNION ALL
SELECT
    file_name, line_no, line_text,
    CASE
        WHEN occurrence > 1 THEN 'duplicate'
        WHEN sales IS NULL OR sales <= 0 THEN 'bad_sales'
        WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
    END AS reason
FROM numbered
WHERE reason IS NOT NULL
