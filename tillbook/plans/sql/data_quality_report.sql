WITH $lines
SELECT
    strftime(order_date, '%Y-%m') AS order_ym,
    count(*) AS rows_in,
    count(*) - count(DISTINCT raw) AS repeated,
    count(*) FILTER (sales IS NULL OR sales <= 0) AS bad_sales,
    count(*) FILTER (quantity IS NULL OR quantity < 1) AS bad_quantity,
    count(*) FILTER (discount IS NULL) AS missing_discount,
    count(*) FILTER (profit IS NULL) AS missing_profit,
    count(*) FILTER (ship_date IS NULL) AS missing_ship_date,
    count(*) FILTER (discount < 0 OR discount >= 1) AS odd_discount,
    count(*) FILTER (ship_date < order_date) AS shipped_early,
    count(*) FILTER (customer_name IS NULL OR trim(customer_name, ' ') = '') AS missing_customer,
    count(*) FILTER (ship_mode IS NULL OR ship_mode NOT IN (SELECT ship_mode FROM ship_terms))
        AS unknown_ship_mode
FROM raw
GROUP BY 1
