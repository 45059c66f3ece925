WITH $lines
SELECT
    order_id, order_date, customer_name, category, sub_category,
    sales::DOUBLE AS sales, discount, profit::DOUBLE AS profit
FROM lines
WHERE is_loss
ORDER BY
    profit, order_id NULLS FIRST, order_date NULLS FIRST, customer_name NULLS FIRST,
    category NULLS FIRST, sub_category NULLS FIRST, sales, discount
LIMIT 25
