WITH $feed,
dispatches AS (SELECT order_id, min(shipped_at)::DATE AS day FROM shipment_notices GROUP BY ALL)
SELECT
    row_id, order_id, order_date, ship_mode, sales::DOUBLE AS sales,
    coalesce(l.ship_date, day) AS ship_date,
    (coalesce(l.ship_date, day) - order_date)::INT AS fulfillment_days,
    l.ship_date IS NULL AND day IS NOT NULL AS updated
FROM feed_lines l LEFT JOIN dispatches USING (order_id)
