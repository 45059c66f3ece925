WITH RECURSIVE $baskets,
links AS (
    SELECT unnest([product_a, product_b]) AS x, unnest([product_b, product_a]) AS y
    FROM pairs
    WHERE 50 * orders_both >= orders_a + orders_b - orders_both
),
reachable AS (
    SELECT product_name, product_name AS relative FROM products
    UNION
    SELECT product_name, y FROM reachable JOIN links ON x = relative
)
SELECT product_name, min(relative) AS family_name, count(*) AS family_size
FROM reachable
GROUP BY ALL
