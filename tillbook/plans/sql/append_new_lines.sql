WITH $lines, $feed,
arrivals AS (
    SELECT *, NULL::TIMESTAMP AS received_at FROM kept
    UNION ALL BY NAME
    SELECT * EXCLUDE (sent_at) FROM messages
),
stored AS (
    SELECT
        * EXCLUDE (received_at),
        if(bool_or(received_at IS NULL), 'initial', strftime(min(received_at), '%Y-%m')) AS batch
    FROM arrivals
    GROUP BY ALL
)
SELECT * REPLACE (
    coalesce(discount, 0) AS discount, sales::DOUBLE AS sales, coalesce(profit, 0)::DOUBLE AS profit
)
FROM stored
