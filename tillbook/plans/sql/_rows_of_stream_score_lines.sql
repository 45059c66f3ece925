WITH $feed,
dispatches AS (SELECT order_id, min(shipped_at)::DATE AS day FROM shipment_notices GROUP BY ALL),
shipped AS (
    SELECT *, coalesce(ship_date, day) - order_date AS days
    FROM feed_kept LEFT JOIN dispatches USING (order_id)
)
SELECT
    row_id, order_id, product_name, coalesce(discount, 0) AS discount, profit < 0 AS is_loss,
    CASE WHEN days >= 0 THEN days > promised_days END AS is_late
FROM shipped LEFT JOIN ship_terms USING (ship_mode)
