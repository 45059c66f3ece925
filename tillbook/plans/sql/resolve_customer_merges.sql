WITH RECURSIVE $lines,
notes AS (
    SELECT old_name, new_name
    FROM customer_merges
    WHERE old_name <> new_name
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY merged_on DESC, merge_id DESC) = 1
),
customers AS (
    SELECT customer_name, sum(sales) AS amount
    FROM lines
    WHERE customer_name IS NOT NULL
    GROUP BY ALL
),
walks AS (
    SELECT customer_name, customer_name AS reached, [customer_name] AS path FROM customers
    UNION ALL
    SELECT customer_name, new_name, list_append(path, new_name)
    FROM walks JOIN notes ON old_name = reached
    WHERE NOT list_contains(path, new_name)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT old_name FROM notes))
SELECT
    customer_name,
    coalesce(reached, customer_name) AS final_name,
    (len(path) - 1)::INT AS hops,
    amount::DOUBLE AS revenue,
    (sum(amount) OVER (PARTITION BY final_name))::DOUBLE AS account_revenue
FROM customers LEFT JOIN ends USING (customer_name)
