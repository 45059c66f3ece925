WITH $records
SELECT $as_doubles FROM csv_lines
