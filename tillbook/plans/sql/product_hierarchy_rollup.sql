WITH $lines,
nodes AS (
    SELECT
        (3 - bit_count(grouping(category, sub_category, product_name)))::INT AS depth,
        category, sub_category, product_name,
        sum(sales) AS revenue, sum(profit) AS profit, sum(quantity)::BIGINT AS units_sold,
        count(DISTINCT order_id) AS orders
    FROM lines
    GROUP BY ROLLUP (category, sub_category, product_name)
    HAVING count(*) > 0
)
SELECT
    * REPLACE (revenue::DOUBLE AS revenue, profit::DOUBLE AS profit),
    revenue / CASE depth
        WHEN 1 THEN sum(revenue) OVER (PARTITION BY depth)
        WHEN 2 THEN sum(revenue) OVER (PARTITION BY depth, category)
        WHEN 3 THEN sum(revenue) OVER (PARTITION BY depth, category, sub_category)
    END AS share_of_parent
FROM nodes
