WITH $lines
SELECT
    grouping(order_year, region, segment, category)::INT AS rolled_up,
    order_year, region, segment, category,
    $measures,
    count(DISTINCT order_id) AS orders
FROM lines
GROUP BY CUBE (order_year, region, segment, category)
HAVING count(*) > 0
