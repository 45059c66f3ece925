WITH $lines
SELECT
    order_year, order_quarter, region, category,
    count(*) AS line_items,
    sum(sales)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    count(DISTINCT [sub_category, product_name]) AS product_rows,
    count(DISTINCT [customer_name, segment, city]) AS customer_rows
FROM lines
GROUP BY ALL
