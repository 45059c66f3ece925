WITH $lines,
months AS (
    SELECT order_ym, count(*) AS orders, (count(*) + 19) // 20 AS drawn
    FROM (SELECT min(order_ym) AS order_ym FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
    GROUP BY order_ym
)
SELECT order_ym, orders / drawn AS weight FROM (SELECT *, unnest(range(drawn)) FROM months)
