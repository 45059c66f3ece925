$lines,
items AS (
    SELECT DISTINCT order_id, product_name
    FROM lines
    WHERE order_id IS NOT NULL AND product_name IS NOT NULL
),
products AS (SELECT product_name, count(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
    SELECT
        a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_both,
        pa.baskets AS orders_a, pb.baskets AS orders_b
    FROM items a
    JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name
    JOIN products pa ON pa.product_name = a.product_name
    JOIN products pb ON pb.product_name = b.product_name
    GROUP BY ALL
    HAVING count(*) >= 3
)
