WITH $lines
SELECT
    order_id,
    min(order_date) AS order_date,
    max(ship_date) AS ship_date,
    min(customer_name) AS customer_name,
    count(*) AS line_items,
    sum(quantity)::BIGINT AS units,
    sum(sales)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    sum(profit) < 0 AS is_loss,
    greatest(
        count(DISTINCT order_date), count(DISTINCT ship_mode), count(DISTINCT customer_name),
        count(DISTINCT segment), count(DISTINCT region), count(DISTINCT city)
    ) > 1 AS conflicting
FROM lines
WHERE order_id IS NOT NULL
GROUP BY order_id
