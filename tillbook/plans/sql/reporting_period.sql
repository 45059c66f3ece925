WITH $lines
SELECT
    min(order_ym) AS first_month, max(order_ym) AS last_month,
    count(DISTINCT order_ym) AS months, count(DISTINCT order_id) AS total_orders
FROM lines
