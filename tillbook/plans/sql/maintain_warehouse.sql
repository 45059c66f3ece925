WITH $lines, $feed, $changes,
appended AS (SELECT $enriched FROM (FROM kept UNION FROM feed_kept)),
merged AS (
    SELECT * FROM appended a WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.row_id = a.row_id)
    UNION ALL BY NAME
    SELECT $enriched FROM winners WHERE change_type = 'upsert' AND sales > 0 AND quantity >= 1
),
dispatches AS (SELECT order_id, min(shipped_at)::DATE AS day FROM shipment_notices GROUP BY ALL),
shipped AS (
    SELECT m.* REPLACE ((coalesce(ship_date, day) - order_date)::INT AS fulfillment_days)
    FROM merged m LEFT JOIN dispatches d ON m.order_id = d.order_id
),
states AS (
    SELECT 1 AS step, * FROM lines
    UNION ALL BY NAME SELECT 2 AS step, * FROM appended
    UNION ALL BY NAME SELECT 3 AS step, * FROM merged
    UNION ALL BY NAME SELECT 4 AS step, * FROM shipped
    UNION ALL BY NAME SELECT 5 AS step, * FROM shipped
),
inputs AS (
    SELECT 1 AS step, count(*) AS rows_in, (SELECT count(*) FROM lines) AS added FROM order_lines
    UNION ALL
    SELECT 2, count(*), (SELECT count(*) FROM appended) - (SELECT count(*) FROM lines) FROM order_feed
    UNION ALL SELECT 3, count(*), NULL FROM line_corrections
    UNION ALL SELECT 4, count(*), NULL FROM shipment_notices
    UNION ALL SELECT 5, count(*), 0 FROM order_feed
)
SELECT
    step, rows_in, rows_in - added AS rows_dropped,
    count(sales) AS line_items,
    count(sales) FILTER (fulfillment_days IS NULL) AS untimed_lines,
    count(sales) FILTER (order_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-08') AS lookup_lines,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    count(DISTINCT [category, sub_category, product_name]) FILTER (sales > 0) AS product_rows,
    count(DISTINCT [customer_name, segment, region, city]) FILTER (sales > 0) AS customer_rows,
    count(DISTINCT [order_date]) FILTER (sales > 0) AS date_rows,
    count(DISTINCT order_id) AS order_rows
FROM inputs LEFT JOIN states USING (step)
GROUP BY step, rows_in, added
