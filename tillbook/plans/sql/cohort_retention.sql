WITH $lines,
dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_name) AS first_date
    FROM lines
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
),
cells AS (
    SELECT
        strftime(first_date, '%Y-%m') AS cohort_ym,
        date_diff('month', first_date, order_date)::INT AS months_since,
        count(DISTINCT customer_name) AS customers,
        sum(sales) AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT
    * REPLACE (revenue::DOUBLE AS revenue),
    max(customers) FILTER (months_since = 0) OVER (PARTITION BY cohort_ym) AS cohort_size,
    customers / cohort_size AS retention,
    sum(revenue) OVER (PARTITION BY cohort_ym ORDER BY months_since) / cohort_size AS lifetime_value
FROM cells
