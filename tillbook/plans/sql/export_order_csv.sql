WITH $lines
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(ship_mode, '') AS ship_mode,
    nullif(customer_name, '') AS customer_name,
    nullif(segment, '') AS segment,
    nullif(region, '') AS region,
    nullif(city, '') AS city,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(product_name, '') AS product_name,
    sales::DOUBLE AS sales,
    profit::DOUBLE AS profit
)
FROM raw
