WITH $lines
SELECT row_id, order_id, product_name, coalesce(discount, 0) AS discount, profit < 0 AS is_loss
FROM kept
WHERE profit IS NOT NULL AND order_date >= DATE '2025-01-01'
