WITH $feed,
timely AS (
    SELECT DISTINCT * EXCLUDE (received_at)
    FROM messages
    WHERE received_at <= sent_at + INTERVAL 24 HOUR
)
SELECT
    date_trunc('hour', sent_at) AS hour_start, region, count(*) AS line_items,
    sum(sales)::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit
FROM timely
GROUP BY ALL
