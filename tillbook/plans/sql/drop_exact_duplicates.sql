WITH $lines
SELECT $as_doubles FROM (SELECT DISTINCT * FROM raw)
