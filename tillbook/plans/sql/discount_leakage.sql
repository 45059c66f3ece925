WITH $lines,
listed AS (
    SELECT *, sales / (1 - discount) AS amount FROM lines WHERE discount >= 0 AND discount < 1
)
SELECT
    region, segment, category,
    sum(sales)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    sum(amount) AS list_revenue,
    sum(amount * discount) AS given_away,
    coalesce(sum(amount * (discount - 0.15)) FILTER (discount > 0.15), 0) AS kept_at_15,
    coalesce(sum(amount * (discount - 0.30)) FILTER (discount > 0.30), 0) AS kept_at_30
FROM listed
GROUP BY ALL
