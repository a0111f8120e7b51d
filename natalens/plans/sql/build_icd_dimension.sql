WITH
    chapters AS (SELECT ord, translate(COLUMNS('cat|descricao'), '[]ü', '()u') FROM icd_chapters),
    blocks AS (SELECT ord, translate(COLUMNS('cat|descricao'), '[]ü', '()u') FROM icd_groups),
    categories AS (SELECT translate(COLUMNS(*), '[]ü', '()u') FROM icd_categories)
SELECT
    cat AS causabas,
    (SELECT c.descricao[9:] FROM chapters AS c WHERE cat BETWEEN catinic AND catfim ORDER BY ord LIMIT 1)
        AS capitulo_cid10,
    (SELECT format('({}-{}) {}', catinic, catfim, b.descricao) FROM blocks AS b
        WHERE cat BETWEEN catinic AND catfim ORDER BY ord LIMIT 1) AS grupo_cid10,
    cat || ' ' || descricao AS causabas_categoria
FROM categories
