WITH $lines, $calendar,
daily AS (
    SELECT sub_category, order_date AS sold_on, sum(sales) AS sales, sum(profit) AS profit
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT sub_category, unnest((SELECT list(day) FROM calendar)) AS day
    FROM (SELECT DISTINCT sub_category FROM daily)
)
SELECT
    g.sub_category,
    day AS order_date,
    coalesce(sum(sales) FILTER (sold_on = day), 0)::DOUBLE AS revenue,
    coalesce(sum(sales) FILTER (sold_on > day - 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(sales), 0)::DOUBLE AS revenue_28d,
    sum(profit) / sum(sales) AS margin_28d
FROM grid g
LEFT JOIN daily d
    ON d.sub_category IS NOT DISTINCT FROM g.sub_category AND sold_on BETWEEN day - 27 AND day
GROUP BY ALL
