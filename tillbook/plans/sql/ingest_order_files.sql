WITH $records
SELECT $as_doubles FROM (SELECT * EXCLUDE (line_text) FROM records)
