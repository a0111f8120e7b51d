-- Counts the rows of the including statement's `received` into facts.
SELECT
    death.codmunres AS codigo, ano, municipio, uf, regiao, tipo_do_obito, causabas, capitulo_cid10, grupo_cid10,
    grupo_principais, causabas_categoria, faixa_de_peso, racacor, count(*) AS obitos
FROM ${classes} AS death
LEFT JOIN ${build_municipality_dimension} AS place ON death.codmunres IS NOT DISTINCT FROM place.codmunres
LEFT JOIN ${build_icd_dimension} USING (causabas)
WHERE kept
GROUP BY ALL
