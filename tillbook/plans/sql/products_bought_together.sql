WITH $baskets
SELECT
    *,
    orders_both / orders_a AS confidence,
    orders_both * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM pairs
