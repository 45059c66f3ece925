WITH $lines, $feed,
sides AS (SELECT *, false AS is_new FROM kept UNION ALL SELECT *, true FROM feed_kept),
shares AS (
    SELECT
        column_name, value,
        bool_and(is_new) AS unseen,
        count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM kept) AS old_share,
        count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM feed_kept) AS new_share
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        ship_mode, customer_name, segment, region, city, category, sub_category, product_name
    ))
    GROUP BY column_name, value
)
SELECT
    column_name,
    1 - sum(least(old_share, new_share)) FILTER (old_share + new_share IS NOT NULL) AS moved_share,
    count(*) FILTER (unseen) AS unseen_values,
    sum(unseen::INT * new_share) AS unseen_share
FROM shares
GROUP BY ALL
