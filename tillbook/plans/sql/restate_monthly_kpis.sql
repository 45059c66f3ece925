WITH $corrected,
states AS (
    SELECT order_ym, region, sales, profit, false AS restated FROM lines
    UNION ALL
    SELECT order_ym, region, sales, profit, true FROM corrected
)
SELECT
    order_ym, region,
    count(*) FILTER (NOT restated) AS lines_before,
    count(*) FILTER (restated) AS lines_after,
    sum(if(restated, 0, sales))::DOUBLE AS revenue_before,
    sum(if(restated, sales, 0))::DOUBLE AS revenue_after,
    sum(if(restated, 0, profit))::DOUBLE AS profit_before,
    sum(if(restated, profit, 0))::DOUBLE AS profit_after
FROM states
GROUP BY ALL
