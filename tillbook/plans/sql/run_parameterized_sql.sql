WITH $lines
SELECT sub_category, ship_mode, count(DISTINCT order_id) AS orders, $rounded_totals
FROM lines
WHERE city = 'Esker''s Rest' AND order_year = 2024
GROUP BY ALL
