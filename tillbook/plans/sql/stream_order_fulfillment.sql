WITH $feed,
placed AS (
    SELECT order_id, min(sent_at) AS placed_at
    FROM messages
    WHERE order_id IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    p.order_id, placed_at,
    min(n.shipped_at) AS shipped_at,
    (min(n.shipped_at)::DATE - placed_at::DATE)::INT AS fulfillment_days,
    count(n.shipped_at) = 0 AS overdue
FROM placed p
LEFT JOIN shipment_notices n
    ON n.order_id = p.order_id AND n.shipped_at BETWEEN placed_at AND placed_at + INTERVAL 336 HOUR
GROUP BY p.order_id, placed_at
