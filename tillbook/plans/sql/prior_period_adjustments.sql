WITH $lines,
month_ends AS (
    SELECT strftime(changed_at, '%Y-%m') AS booked_ym, change_type, $line_columns
    FROM line_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY row_id, booked_ym ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
upserts AS (
    SELECT $enriched FROM month_ends WHERE change_type = 'upsert' AND sales > 0 AND quantity >= 1
),
versions AS (SELECT '' AS booked_ym, * FROM lines UNION ALL BY NAME FROM upserts),
steps AS (
    SELECT
        row_id, booked_ym,
        lag(booked_ym, 1, '') OVER (PARTITION BY row_id ORDER BY booked_ym) AS previous_ym
    FROM month_ends
),
postings AS (
    SELECT booked_ym, order_ym, true AS added, sales, profit FROM upserts
    UNION ALL
    SELECT s.booked_ym, order_ym, false, -sales, -profit
    FROM steps s JOIN versions v ON v.row_id = s.row_id AND v.booked_ym = s.previous_ym
)
SELECT
    booked_ym, order_ym,
    count(*) FILTER (added) AS lines_added,
    count(*) FILTER (NOT added) AS lines_removed,
    sum(sales)::DOUBLE AS revenue_change,
    sum(profit)::DOUBLE AS profit_change
FROM postings
GROUP BY ALL
