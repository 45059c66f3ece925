WITH $records
SELECT
    order_date, region, count(*) AS line_items, count(DISTINCT order_id) AS orders,
    sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM csv_lines
GROUP BY ALL
