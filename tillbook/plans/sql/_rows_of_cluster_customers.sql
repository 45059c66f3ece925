WITH $lines
SELECT
    customer_name,
    count(DISTINCT order_id) AS orders,
    sum(sales)::DOUBLE AS revenue,
    avg(quantity) AS avg_quantity,
    avg(least(greatest(discount, 0), 1)) AS avg_discount
FROM lines
WHERE customer_name IS NOT NULL
GROUP BY ALL
