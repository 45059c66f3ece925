split AS (
    SELECT
        file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS fields
    FROM (
        SELECT * REPLACE (if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line_text)
        FROM order_csv_lines
    )
    WHERE line_text <> ''
),
headed AS (
    SELECT
        r.file_name, r.line_no, r.line_text, h.fields AS header,
        [if(f IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None'), NULL, f) FOR f IN r.fields] AS cells
    FROM split r
    LEFT JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE r.line_no > 1
),
texts AS (
    SELECT
        file_name, line_no, line_text,
        coalesce(len(header) = len(cells), false) AS complete,
        cells[list_position(header, 'row_id')] AS row_id,
        cells[list_position(header, 'order_id')] AS order_id,
        cells[list_position(header, 'order_date')] AS order_date,
        cells[list_position(header, 'ship_date')] AS ship_date,
        cells[list_position(header, 'ship_mode')] AS ship_mode,
        cells[list_position(header, 'customer_name')] AS customer_name,
        cells[list_position(header, 'segment')] AS segment,
        cells[list_position(header, 'region')] AS region,
        cells[list_position(header, 'city')] AS city,
        cells[list_position(header, 'category')] AS category,
        cells[list_position(header, 'sub_category')] AS sub_category,
        cells[list_position(header, 'product_name')] AS product_name,
        cells[list_position(header, 'quantity')] AS quantity,
        cells[list_position(header, 'discount')] AS discount,
        cells[list_position(header, 'sales')] AS sales,
        cells[list_position(header, 'profit')] AS profit,
        cells[list_position(header, 'memo')] AS memo
    FROM headed
),
judged AS (
    SELECT *, complete
        AND list_bool_and([
            v IS NULL
            OR (regexp_full_match(v, '-?\d+(\.0+)?') AND try_cast(v AS BIGINT) IS NOT NULL)
            FOR v IN [row_id, quantity]
        ])
        AND list_bool_and([
            v IS NULL
            OR (regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001'
                AND try_cast(v AS DATE) IS NOT NULL)
            FOR v IN [order_date, ship_date]
        ])
        AND list_bool_and([
            v IS NULL OR regexp_full_match(v, '-?\d+(\.\d+)?') FOR v IN [discount, sales, profit]
        ])
        AND list_bool_and([
            v IS NULL OR try_cast(v AS DECIMAL(18, 4)) IS NOT NULL FOR v IN [sales, profit]
        ]) AS well_formed
    FROM texts
),
records AS (
    SELECT * EXCLUDE (complete, well_formed) REPLACE (
        try_cast(row_id AS BIGINT) AS row_id,
        try_cast(order_date AS DATE) AS order_date,
        try_cast(ship_date AS DATE) AS ship_date,
        try_cast(quantity AS BIGINT) AS quantity,
        try_cast(discount AS DOUBLE) AS discount,
        try_cast(sales AS DECIMAL(18, 4)) AS sales,
        try_cast(profit AS DECIMAL(18, 4)) AS profit
    )
    FROM judged
    WHERE well_formed
),
csv_kept AS (SELECT DISTINCT $line_columns, memo FROM records WHERE sales > 0 AND quantity >= 1),
csv_lines AS (SELECT $enriched FROM csv_kept)
