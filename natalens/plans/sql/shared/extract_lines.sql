-- Every line of every delivered file with its fields. A piece between semicolons starts a new field
-- if an even number of quotes precedes it.
WITH
    split AS (
        SELECT file_id, sistema, ano, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM landed_extracts WHERE content <> ''
    ),
    lines AS (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split),
    pieces AS (
        SELECT *, generate_subscripts(string_split(line, ';'), 1) AS piece_no, unnest(string_split(line, ';')) AS piece
        FROM lines
    ),
    marked AS (
        SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
            PARTITION BY file_id, line_no ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS starts_field
        FROM pieces
    ),
    numbered AS (
        SELECT *, count_if(starts_field) OVER (PARTITION BY file_id, line_no ORDER BY piece_no) AS field_no FROM marked
    ),
    fields AS (
        SELECT file_id, sistema, ano, line_no, line, field_no, string_agg(piece, ';' ORDER BY piece_no) AS field
        FROM numbered GROUP BY ALL
    )
SELECT
    file_id, sistema, ano, line_no::INTEGER AS line_no, line,
    list(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END ORDER BY field_no) AS fields
FROM fields
GROUP BY ALL
