WITH per_file AS (
    SELECT file_id, count(*) FILTER (is_sound) AS good, count(*) FILTER (NOT is_sound) AS bad
    FROM ${extract_data_lines} GROUP BY ALL
)
SELECT
    sistema, ano, count(*) AS files, count(*) - count(good) AS empty_files,
    coalesce(sum(good), 0)::BIGINT AS accepted, coalesce(sum(bad), 0)::BIGINT AS rejected
FROM landed_extracts LEFT JOIN per_file USING (file_id)
GROUP BY sistema, ano
