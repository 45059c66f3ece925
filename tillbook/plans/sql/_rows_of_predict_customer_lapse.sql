WITH $lines
SELECT
    customer_name,
    max(order_date) FILTER (order_ym < '2025-07') AS last_order_date,
    count(*) FILTER (order_ym BETWEEN '2025-07' AND '2025-12') = 0 AS lapsed
FROM lines
WHERE customer_name IS NOT NULL
GROUP BY customer_name
HAVING last_order_date IS NOT NULL
