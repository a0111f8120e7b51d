WITH layouts AS (SELECT file_id, list(clean_name ORDER BY field_no) AS names FROM ${clean_extract_headers} GROUP BY ALL)
SELECT
    file_id, line_no, sistema, ano,
    nullif(fields[list_position(names, 'numerodo')], '') AS numerodo,
    nullif(fields[list_position(names, 'dtobito')], '') AS dtobito,
    nullif(fields[list_position(names, 'codmunres')], '') AS codmunres,
    nullif(fields[list_position(names, 'causabas')], '') AS causabas,
    nullif(fields[list_position(names, 'peso')], '') AS peso,
    nullif(fields[list_position(names, 'racacor')], '') AS racacor,
    nullif(fields[list_position(names, 'gestacao')], '') AS gestacao,
    nullif(fields[list_position(names, 'semagestac')], '') AS semagestac,
    nullif(fields[list_position(names, 'idade')], '') AS idade
FROM ${extract_data_lines} JOIN layouts USING (file_id)
WHERE is_sound AND ano BETWEEN 2012 AND 2023
