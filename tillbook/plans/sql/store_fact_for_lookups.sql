WITH $lines,
flagged AS (
    SELECT
        sales, profit,
        order_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-08' AS in_period,
        region = 'Ostvale' AS in_region,
        category = 'Devices' AS in_category
    FROM lines
)
SELECT
    lookup, count(sales) AS line_items, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM (VALUES ('date'), ('region'), ('category'), ('combined')) AS lookups (lookup)
LEFT JOIN flagged ON CASE lookup
    WHEN 'date' THEN in_period
    WHEN 'region' THEN in_region
    WHEN 'category' THEN in_category
    ELSE in_period AND in_region AND in_category
END
GROUP BY ALL
