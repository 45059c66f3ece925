$lines, $changes,
corrected AS (
    SELECT * FROM lines WHERE NOT EXISTS (SELECT 1 FROM winners WHERE winners.row_id = lines.row_id)
    UNION ALL BY NAME
    SELECT $enriched FROM winners WHERE change_type = 'upsert' AND sales > 0 AND quantity >= 1
)
