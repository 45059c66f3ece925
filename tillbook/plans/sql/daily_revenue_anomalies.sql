WITH $lines, $calendar,
grid AS (
    SELECT region, unnest((SELECT list(day) FROM calendar)) AS day
    FROM (SELECT DISTINCT region FROM lines WHERE order_date IS NOT NULL)
),
daily AS (
    SELECT g.region, day, coalesce(sum(sales), 0)::DOUBLE AS revenue
    FROM grid g LEFT JOIN lines l ON l.region IS NOT DISTINCT FROM g.region AND order_date = day
    GROUP BY ALL
),
compared AS (
    SELECT
        d.region, d.day AS order_date, d.revenue,
        avg(p.revenue) AS baseline, stddev_samp(p.revenue) AS spread
    FROM daily d
    JOIN daily p ON p.region IS NOT DISTINCT FROM d.region AND p.day BETWEEN d.day - 28
        AND d.day - 1
    GROUP BY ALL
    HAVING count(*) = 28
)
SELECT *, (revenue - baseline) / spread AS z_score
FROM compared
WHERE spread > 0 AND abs(z_score) > 3
