WITH RECURSIVE $baskets,
total AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
occurrences AS (
    SELECT order_id, [product_name] AS members FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_name) AS grown
    FROM occurrences JOIN items USING (order_id)
    WHERE product_name > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, product_name)
        >= greatest(5, ((FROM total) + 9999) // 10000)
)
SELECT
    array_to_string(members, ' | ') AS bundle,
    len(members)::INT AS bundle_size,
    count(*) AS orders,
    count(*) / (FROM total) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
