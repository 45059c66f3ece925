winners AS (
    SELECT change_id, changed_at, change_type, $line_columns
    FROM line_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
