WITH $lines,
active AS (
    SELECT customer_name, date_trunc('month', order_date)::DATE AS month, sum(sales) AS sales
    FROM lines
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM active
),
carried AS (
    SELECT customer_name, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
),
states AS (
    SELECT *, month = min(month) OVER (PARTITION BY customer_name) AS is_new
    FROM active FULL JOIN carried USING (customer_name, month)
)
SELECT
    strftime(month, '%Y-%m') AS order_ym,
    count(sales) FILTER (is_new) AS new_customers,
    count(sales) FILTER (was_active) AS retained,
    count(sales) FILTER (NOT is_new AND was_active IS NULL) AS returned,
    count(*) FILTER (was_active AND sales IS NULL) AS lapsed,
    coalesce(sum(sales) FILTER (is_new), 0)::DOUBLE AS new_revenue,
    coalesce(sum(sales) FILTER (NOT is_new), 0)::DOUBLE AS repeat_revenue
FROM months LEFT JOIN states USING (month)
GROUP BY ALL
