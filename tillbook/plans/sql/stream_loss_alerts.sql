WITH $feed,
losses AS (
    SELECT DISTINCT * EXCLUDE (received_at)
    FROM messages
    WHERE profit < 0 AND sent_at IS NOT NULL AND product_name IS NOT NULL
),
running AS (
    SELECT
        product_name, sent_at, -sum(profit) OVER so_far AS loss, count(*) OVER so_far AS line_count
    FROM losses
    WINDOW so_far AS (PARTITION BY product_name, sent_at::DATE ORDER BY sent_at)
)
SELECT
    product_name, sent_at::DATE AS alert_date, min(sent_at) AS alert_at,
    min(loss)::DOUBLE AS loss_at_alert, min(line_count) AS lines_at_alert
FROM running
WHERE loss >= 100
GROUP BY ALL
