WITH $records
SELECT
    (SELECT count(*) FROM judged WHERE NOT well_formed) AS rows_malformed,
    (SELECT count(*) FROM records) AS rows_in,
    count(*) AS rows_out,
    round(sum(sales), 2)::DOUBLE AS total_revenue,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    $margin_pct AS profit_margin_pct,
    count(DISTINCT order_id) AS total_orders,
    ((sum(sales) * 10000)::HUGEINT + 50 * total_orders) // nullif(100 * total_orders, 0) / 100
        AS avg_order_value,
    count(DISTINCT customer_name) AS unique_customers,
    count(DISTINCT order_ym) AS months
FROM csv_lines
