SELECT
    count(*) AS line_items, count(DISTINCT order_id) AS orders,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_lines
