WITH all_lines AS ${extract_lines}
SELECT
    data.*,
    len(data.fields) = len(header.fields) AND length(regexp_replace(data.line, '[^"]', '', 'g')) % 2 = 0 AS is_sound
FROM all_lines AS data JOIN all_lines AS header USING (file_id)
WHERE header.line_no = 1 AND data.line_no > 1 AND data.line <> ''
