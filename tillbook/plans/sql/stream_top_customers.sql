WITH $lines, $feed,
accounts AS (
    SELECT customer_name, segment, $rounded_totals, count(DISTINCT order_id) AS orders
    FROM (SELECT $enriched FROM (FROM kept UNION FROM feed_kept))
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY revenue DESC, customer_name NULLS FIRST, segment NULLS FIRST))::INT
        AS position,
    *
FROM accounts
QUALIFY position <= 10
