WITH $lines,
days AS (
    SELECT customer_name, order_date, region, city
    FROM lines
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL AND region IS NOT NULL
        AND city IS NOT NULL
    GROUP BY customer_name, order_date, region, city
    QUALIFY row_number() OVER (
        PARTITION BY customer_name, order_date ORDER BY sum(sales) DESC, region, city
    ) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_name ORDER BY order_date)
            - row_number() OVER (PARTITION BY customer_name, region, city ORDER BY order_date)
                AS island
    FROM days
),
runs AS (
    SELECT customer_name, region, city, island, min(order_date) AS valid_from
    FROM islands
    GROUP BY ALL
)
SELECT
    customer_name, (row_number() OVER later)::INT AS version, region, city, valid_from,
    lead(valid_from) OVER later AS valid_to
FROM runs
WINDOW later AS (PARTITION BY customer_name ORDER BY valid_from)
