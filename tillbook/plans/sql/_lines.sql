raw AS (SELECT $line_columns FROM order_lines),
kept AS (SELECT DISTINCT * FROM raw WHERE sales > 0 AND quantity >= 1),
lines AS (SELECT $enriched FROM kept)
