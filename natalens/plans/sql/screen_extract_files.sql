WITH
    layouts AS (SELECT file_id, list(DISTINCT clean_name) AS names FROM ${clean_extract_headers} GROUP BY ALL),
    counted AS (SELECT file_id, count(*) AS n FROM ${extract_data_lines} WHERE is_sound GROUP BY ALL),
    described AS (
        SELECT
            file_id, sistema, ano, landed_at, coalesce(names, []) AS names, coalesce(n, 0) AS certificates,
            ['dtobito', 'codmunres', 'causabas', 'peso', 'racacor'] || CASE sistema
                WHEN 'SIM-DOFET' THEN ['gestacao', 'semagestac'] WHEN 'SIM-DOINF' THEN ['idade'] ELSE []
            END AS needed
        FROM landed_extracts LEFT JOIN layouts USING (file_id) LEFT JOIN counted USING (file_id)
    ),
    judged AS (
        SELECT *, [name FOR name IN needed IF NOT list_contains(names, name)] AS lacking,
            row_number() OVER (ORDER BY landed_at, file_id) AS arrival
        FROM described
    )
SELECT
    file.file_id, file.sistema, file.ano,
    if(file.lacking = [], 'admitted', 'refused') AS status,
    coalesce(array_to_string(list_sort(file.lacking), ','), '') AS missing,
    file.certificates,
    earlier.file_id AS previous_file_id,
    CASE WHEN earlier.file_id IS NOT NULL THEN coalesce(array_to_string(
        list_sort([name FOR name IN file.names IF NOT list_contains(earlier.names, name)]), ','), '') END AS added,
    CASE WHEN earlier.file_id IS NOT NULL THEN coalesce(array_to_string(
        list_sort([name FOR name IN earlier.names IF NOT list_contains(file.names, name)]), ','), '') END AS dropped
FROM judged AS file
ASOF LEFT JOIN (FROM judged WHERE lacking = []) AS earlier
    ON file.sistema = earlier.sistema AND file.arrival > earlier.arrival
