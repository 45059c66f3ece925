WITH $lines
SELECT
    order_ym, region, ship_mode,
    count(*) AS line_items,
    count(promised_days) FILTER (ship_date >= order_date) AS measured_lines,
    count(*) FILTER (ship_date >= order_date AND fulfillment_days > promised_days) AS late_lines,
    late_lines / nullif(measured_lines, 0) AS late_share,
    avg(fulfillment_days - promised_days)
        FILTER (ship_date >= order_date AND fulfillment_days > promised_days) AS avg_days_late
FROM lines LEFT JOIN ship_terms USING (ship_mode)
GROUP BY 1, 2, 3
