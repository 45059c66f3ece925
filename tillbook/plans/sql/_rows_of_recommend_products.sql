WITH $lines,
bought AS (
    SELECT DISTINCT customer_name, product_name
    FROM lines
    WHERE order_ym < '2025-07' AND customer_name IS NOT NULL AND product_name IS NOT NULL
),
choices AS (
    SELECT customer_name, (SELECT count(DISTINCT product_name) FROM bought) - count(*) AS unbought
    FROM bought
    GROUP BY customer_name
)
SELECT customer_name, unnest(generate_series(1, least(10, unbought)))::INT AS position FROM choices
