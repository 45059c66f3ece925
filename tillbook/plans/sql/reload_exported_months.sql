WITH $lines, $records,
exported AS (
    SELECT $enriched
    FROM (SELECT DISTINCT * EXCLUDE (memo) FROM csv_kept WHERE order_date IS NOT NULL)
),
stored AS (
    SELECT *, true AS reloaded FROM exported
    UNION ALL
    SELECT *, false FROM lines ANTI JOIN exported USING (order_ym)
)
SELECT
    order_ym, region, reloaded,
    count(*) AS line_items, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM stored
GROUP BY ALL
