$kpi_by_category
LIMIT 8
