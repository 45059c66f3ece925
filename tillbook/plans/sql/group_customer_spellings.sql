WITH RECURSIVE $lines,
spelled AS (
    SELECT
        customer_name,
        trim(regexp_replace(lower(nfc_normalize(customer_name)), ' +', ' ', 'g'), ' ') AS form,
        list(DISTINCT city) FILTER (city IS NOT NULL) AS cities,
        count(*) AS line_count,
        sum(sales) AS sales
    FROM lines
    WHERE trim(customer_name, ' ') <> ''
    GROUP BY customer_name
),
shortened AS (
    SELECT customer_name, cities, place, md5(form[:place - 1] || form[place + 1:]) AS rest
    FROM (SELECT *, unnest(range(1, length(form) + 1)) AS place FROM spelled)
),
links AS (
    SELECT a.customer_name AS x, b.customer_name AS y FROM spelled a JOIN spelled b USING (form)
    UNION
    SELECT a.customer_name, b.customer_name
    FROM shortened a JOIN shortened b USING (place, rest)
    WHERE list_has_any(a.cities, b.cities)
    UNION
    SELECT a.customer_name, b.customer_name
    FROM shortened a JOIN spelled b ON a.rest = md5(b.form)
    WHERE list_has_any(a.cities, b.cities)
),
both_ways AS (FROM links UNION SELECT y, x FROM links),
reachable AS (
    FROM both_ways UNION SELECT r.x, l.y FROM reachable r JOIN both_ways l ON l.x = r.y
)
SELECT
    x AS customer_name,
    first(y ORDER BY line_count DESC, y) AS canonical_name,
    count(*) AS spellings,
    sum(sales)::DOUBLE AS group_revenue
FROM reachable JOIN spelled ON spelled.customer_name = y
GROUP BY x
