WITH $lines
SELECT $as_doubles FROM (SELECT $line_columns FROM lines)
