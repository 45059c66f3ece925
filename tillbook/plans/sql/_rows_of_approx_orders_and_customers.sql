WITH $lines
SELECT region, period, sum(sales)::DOUBLE AS revenue
FROM (SELECT *, unnest([order_ym, order_ym[:4], 'all']) AS period FROM lines)
WHERE order_date IS NOT NULL
GROUP BY ALL
