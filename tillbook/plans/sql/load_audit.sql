WITH $lines,
counts AS (SELECT (SELECT count(*) FROM raw) AS rows_in, (SELECT count(*) FROM kept) AS rows_out)
SELECT *, rows_in - rows_out AS rows_dropped FROM counts
