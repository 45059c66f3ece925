WITH $feed,
labelled AS (
    SELECT
        unnest(['total', 'month', 'region', 'category', 'segment']) AS breakdown,
        unnest([NULL, order_ym, region, category, segment]) AS label,
        sales, profit
    FROM feed_lines
)
SELECT breakdown, label, count(*) AS line_items, $rounded_totals, $margin_pct AS margin_pct
FROM labelled
GROUP BY ALL
