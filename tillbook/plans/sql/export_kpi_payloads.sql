WITH $payloads,
endpoints AS (
    SELECT unnest([
        'summary', 'monthly-trend', 'by-region', 'by-category', 'top-customers', 'segment-mix',
        'discount-impact'
    ]) AS endpoint
)
SELECT
    endpoint,
    count(record) AS records,
    max(array_to_string(list_sort(json_keys(record)), ',')) AS fields,
    sum(coalesce(record ->> 'revenue', record ->> 'total_revenue')::DECIMAL(30, 2))::DOUBLE
        AS revenue
FROM endpoints LEFT JOIN payloads USING (endpoint)
GROUP BY ALL
