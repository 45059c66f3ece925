* REPLACE (coalesce(discount, 0) AS discount, coalesce(profit, 0) AS profit),
year(order_date)::INT AS order_year,
month(order_date)::INT AS order_month,
strftime(order_date, '%b') AS order_month_name,
strftime(order_date, '%Y-%m') AS order_ym,
'Q' || quarter(order_date) AS order_quarter,
(ship_date - order_date)::INT AS fulfillment_days,
round_even(coalesce(profit, 0)::DOUBLE / sales::DOUBLE * 10000, 0) / 10000 + 0 AS profit_margin,
coalesce(profit, 0) < 0 AS is_loss
