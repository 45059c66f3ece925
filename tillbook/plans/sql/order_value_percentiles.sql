WITH $lines,
valued AS (
    SELECT order_year, segment, order_id, sum(sales)::DOUBLE AS amount
    FROM lines
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year, segment, count(*) AS orders, avg(amount) AS mean_value,
    quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.99) AS p99
FROM valued
GROUP BY ALL
