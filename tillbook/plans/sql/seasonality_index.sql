WITH $lines, $calendar,
months AS (
    SELECT month(day)::INT AS order_month, count(*)::INT AS calendar_days FROM calendar GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(months) FROM months), recursive := true)
    FROM (SELECT category, sum(sales) AS whole FROM lines WHERE order_date IS NOT NULL GROUP BY ALL)
)
SELECT
    g.category, g.order_month,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    calendar_days,
    (revenue / calendar_days) / (whole / (SELECT count(*) FROM calendar)) AS seasonal_index
FROM grid g
LEFT JOIN lines l ON l.category IS NOT DISTINCT FROM g.category AND l.order_month = g.order_month
GROUP BY g.category, g.order_month, calendar_days, whole
