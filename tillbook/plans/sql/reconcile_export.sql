WITH $lines, $records,
fresh AS (
    SELECT DISTINCT * EXCLUDE (memo)
    FROM csv_kept
    WHERE row_id IS NOT NULL AND order_date IS NOT NULL
),
stored AS (
    SELECT * FROM kept
    WHERE row_id IS NOT NULL AND last_day(order_date) IN (SELECT last_day(order_date) FROM fresh)
),
differing AS (
    SELECT row_id FROM (FROM fresh EXCEPT FROM stored)
    UNION
    SELECT row_id FROM (FROM stored EXCEPT FROM fresh)
)
SELECT
    row_id,
    CASE
        WHEN w.n IS NULL THEN 'only_export'
        WHEN e.n IS NULL THEN 'only_warehouse'
        ELSE 'changed'
    END AS status,
    coalesce(w.n, 0) AS warehouse_rows,
    coalesce(e.n, 0) AS export_rows,
    (coalesce(e.sales, 0) - coalesce(w.sales, 0))::DOUBLE AS sales_difference
FROM differing
LEFT JOIN (
    SELECT row_id, count(*) AS n, sum(sales) AS sales FROM stored GROUP BY ALL
) w USING (row_id)
LEFT JOIN (
    SELECT row_id, count(*) AS n, sum(sales) AS sales FROM fresh GROUP BY ALL
) e USING (row_id)
