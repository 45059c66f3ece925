WITH $lines,
visits AS (
    SELECT DISTINCT region, customer_name, order_date
    FROM lines
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
),
days AS (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM visits),
grid AS (
    SELECT region, unnest((FROM days))::DATE AS as_of_date FROM (SELECT DISTINCT region FROM visits)
)
SELECT
    g.region, as_of_date,
    count(DISTINCT customer_name) FILTER (order_date > as_of_date - 30) AS customers_30d,
    count(DISTINCT customer_name) AS customers_90d
FROM grid g
LEFT JOIN visits v
    ON v.region IS NOT DISTINCT FROM g.region AND order_date BETWEEN as_of_date - 89 AND as_of_date
GROUP BY ALL
