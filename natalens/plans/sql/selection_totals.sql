WITH
    reportable AS (
        FROM ${facts} JOIN ${type_choices} USING (tipo_do_obito) WHERE ano IS NOT NULL AND racacor IS NOT NULL
    ),
    levelled AS (
        SELECT 'Municipal' AS nivel, * FROM reportable WHERE uf IS NOT NULL AND municipio IS NOT NULL
        UNION ALL SELECT 'Estadual', * REPLACE (NULL AS municipio) FROM reportable WHERE uf IS NOT NULL
        UNION ALL SELECT 'Nacional', * REPLACE (NULL AS uf, NULL AS municipio) FROM reportable WHERE ${in_a_region}
    )
SELECT
    nivel, uf, municipio, ano, choice AS tipo_do_obito, coalesce(faixa_de_peso, 'Todas') AS faixa_de_peso,
    coalesce(racacor, 'Todas') AS racacor, sum(obitos)::BIGINT AS obitos
FROM levelled
GROUP BY nivel, uf, municipio, ano, choice, CUBE (levelled.faixa_de_peso, levelled.racacor)
