WITH $lines
SELECT row_id, order_date, order_year, order_month, order_month_name, order_ym, order_quarter
FROM lines
