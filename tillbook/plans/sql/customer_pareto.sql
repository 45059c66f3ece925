WITH $lines,
customers AS (
    SELECT customer_name, sum(sales) AS amount
    FROM lines
    WHERE customer_name IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *, row_number() OVER best AS position, sum(amount) OVER best AS so_far,
        sum(amount) OVER () AS whole
    FROM customers
    WINDOW best AS (ORDER BY amount DESC, customer_name)
)
SELECT
    customer_name, amount::DOUBLE AS revenue, position, so_far / whole AS cumulative_share,
    CASE
        WHEN so_far - amount < 0.8 * whole THEN 'A'
        WHEN so_far - amount < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
