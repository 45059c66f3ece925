WITH $lines
SELECT row_id, order_id, product_name, sales::DOUBLE AS sales, profit::DOUBLE AS profit
FROM kept
WHERE profit IS NULL OR order_date >= DATE '2025-01-01'
