SELECT
    subcat AS causabas, capitulo_cid10, grupo_cid10, causabas_categoria,
    subcat || ' ' || descricao AS causabas_subcategoria
FROM (SELECT translate(COLUMNS(*), '[]ü', '()u') FROM icd_subcategories)
LEFT JOIN ${build_icd_dimension} AS icd ON icd.causabas = left(subcat, 3)
