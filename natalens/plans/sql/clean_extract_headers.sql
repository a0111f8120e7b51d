WITH
    headers AS (
        SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS name
        FROM ${extract_lines} WHERE line_no = 1
    ),
    cleaned AS (SELECT *, ${snake_case_of_name} AS stem FROM headers),
    counted AS (SELECT *, row_number() OVER (PARTITION BY file_id, stem ORDER BY field_no) AS use_no FROM cleaned)
SELECT file_id, field_no, name AS raw_name, CASE WHEN use_no = 1 THEN stem ELSE stem || '_' || use_no END AS clean_name
FROM counted
