WITH $lines,
points AS (
    SELECT sub_category, discount, profit::DOUBLE / sales::DOUBLE AS margin
    FROM lines
    WHERE discount >= 0 AND discount < 1
)
SELECT
    sub_category,
    count(*) AS line_items,
    CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(margin, discount) END AS intercept,
    CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(margin, discount) END AS slope,
    CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT margin) > 1
        THEN corr(margin, discount) ** 2
    END AS r_squared,
    CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM points
GROUP BY sub_category
