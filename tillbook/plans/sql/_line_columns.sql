row_id, order_id, order_date, ship_date, ship_mode, customer_name, segment, region, city,
category, sub_category, product_name, quantity,
CASE WHEN NOT isnan(discount) THEN discount END AS discount, sales, profit
