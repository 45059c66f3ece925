WITH $lines
SELECT $as_doubles FROM lines
