WITH $lines
SELECT row_id, order_id, order_date, ship_mode, fulfillment_days > promised_days AS is_late
FROM lines JOIN ship_terms USING (ship_mode)
WHERE ship_date >= order_date AND order_year >= 2025
