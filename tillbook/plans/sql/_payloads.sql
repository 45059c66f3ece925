payloads AS (
    SELECT 'summary' AS endpoint, row_number() OVER () AS position, to_json(t) AS record
    FROM ($kpi_summary) t
    UNION ALL SELECT 'monthly-trend', row_number() OVER (), to_json(t) FROM ($kpi_monthly_trend) t
    UNION ALL SELECT 'by-region', row_number() OVER (), to_json(t) FROM ($kpi_by_region) t
    UNION ALL SELECT 'by-category', row_number() OVER (), to_json(t) FROM ($kpi_by_category) t
    UNION ALL SELECT 'top-customers', row_number() OVER (), to_json(t) FROM ($kpi_top_customers) t
    UNION ALL SELECT 'segment-mix', row_number() OVER (), to_json(t) FROM ($kpi_segment_mix) t
    UNION ALL SELECT 'discount-impact', row_number() OVER (), to_json(t)
    FROM (SELECT * EXCLUDE (line_items) FROM ($kpi_discount_impact)) t
)
