WITH $lines,
modes AS (
    SELECT
        ship_mode, sum(fulfillment_days) AS days, count(fulfillment_days) AS n, count(*) AS orders
    FROM lines
    GROUP BY ALL
)
SELECT
    ship_mode,
    sign(days) * ((200 * abs(days) + n) // nullif(2 * n, 0)) / 100 AS avg_fulfillment_days,
    orders
FROM modes
ORDER BY avg_fulfillment_days NULLS FIRST, ship_mode NULLS FIRST
