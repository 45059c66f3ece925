WITH $lines
SELECT slice_id, $measures
FROM report_slices s
LEFT JOIN lines l
    ON (s.date_from IS NULL OR l.order_date >= s.date_from)
    AND (s.date_to IS NULL OR l.order_date <= s.date_to)
    AND (s.region IS NULL OR l.region = s.region)
    AND (s.category IS NULL OR l.category = s.category)
    AND (s.segment IS NULL OR l.segment = s.segment)
GROUP BY slice_id
