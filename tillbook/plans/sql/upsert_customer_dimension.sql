WITH $lines, $feed,
members AS (
    SELECT
        customer_name, segment, region, city, min(load_number) AS first_load,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM (SELECT *, 1 AS load_number FROM kept UNION ALL SELECT *, 2 FROM feed_kept)
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY
            first_load, customer_name NULLS FIRST, segment NULLS FIRST, region NULLS FIRST,
            city NULLS FIRST
    ) AS customer_key,
    *
FROM members
