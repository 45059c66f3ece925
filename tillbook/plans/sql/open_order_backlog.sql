WITH $lines, $calendar
SELECT region, city, day AS backlog_date, count(*) AS open_lines, sum(sales)::DOUBLE AS open_revenue
FROM lines JOIN calendar ON day >= order_date AND day < coalesce(ship_date, DATE '9999-12-31')
GROUP BY ALL
