WITH $lines,
measures AS (
    SELECT sub_category, unnest(['sales', 'margin']) AS measure, count(*) AS line_items
    FROM lines
    GROUP BY sub_category
)
SELECT *, unnest([5, 25, 50, 75, 95]) AS percentile FROM measures
