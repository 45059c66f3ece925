WITH $payloads,
cells AS (SELECT *, unnest(json_keys(record)) AS field FROM payloads)
SELECT
    replace(endpoint, '-', '_') AS section,
    position::INT AS position,
    field,
    CASE WHEN json_type(record, field) = 'VARCHAR' THEN record ->> field END AS text_value,
    CASE WHEN json_type(record, field) <> 'VARCHAR' THEN (record ->> field)::DOUBLE END
        AS number_value
FROM cells
