WITH $lines,
customers AS (
    SELECT
        customer_name, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS orders, sum(sales) AS revenue
    FROM lines
    WHERE customer_name IS NOT NULL AND order_date < DATE '2026-01-01'
    GROUP BY ALL
)
SELECT
    * REPLACE (revenue::DOUBLE AS revenue),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
