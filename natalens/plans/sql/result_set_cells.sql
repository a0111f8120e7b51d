WITH
    bodies AS (SELECT response_id, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM place_responses),
    usable AS (
        SELECT response_id, json_extract(body, '$.columns[*]') AS columns, json_extract(body, '$.rows[*]') AS all_rows
        FROM bodies
        WHERE json_type(body, '$.columns') = 'ARRAY' AND json_type(body, '$.rows') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(body, '$.columns[*]'))
            AND list_has_all(['ARRAY'], json_type(body, '$.rows[*]'))
    ),
    single_rows AS (
        SELECT response_id, columns, generate_subscripts(all_rows, 1) AS row_no, unnest(all_rows) AS cells FROM usable
    )
SELECT
    response_id, row_no::INTEGER AS row_no, column_no::INTEGER AS column_no,
    json_extract_string(declared, '$.name') AS column_name,
    json_extract_string(cells, format('$[{}]', column_no - 1)) AS cell
FROM (SELECT *, generate_subscripts(columns, 1) AS column_no, unnest(columns) AS declared FROM single_rows)
