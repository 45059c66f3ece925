WITH $changes,
live AS (
    SELECT
        row_id, order_id, order_date, quantity, coalesce(discount, 0) AS discount,
        sales::DOUBLE AS sales, coalesce(profit, 0)::DOUBLE AS profit
    FROM winners
    WHERE change_type = 'upsert' AND sales > 0 AND quantity >= 1
)
SELECT
    row_id, change_id, changed_at,
    CASE
        WHEN change_type = 'delete' THEN 'deleted'
        WHEN live.sales IS NULL THEN 'invalid'
        ELSE 'live'
    END AS status,
    live.* EXCLUDE (row_id)
FROM winners LEFT JOIN live USING (row_id)
