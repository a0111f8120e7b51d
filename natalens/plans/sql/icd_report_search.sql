WITH selected AS (
    SELECT
        1 AS tree, regiao, capitulo_cid10, grupo_cid10, causabas_categoria, faixa_de_peso, racacor,
        sum(obitos) AS obitos
    FROM ${facts} AS fact
    WHERE tipo_do_obito = 'Fetais' AND ano = 2023 AND ${in_a_region}
        AND grupo_cid10 ILIKE '%(p%' AND racacor ILIKE '%AR%'
    GROUP BY ALL
    HAVING sum(fact.obitos)::VARCHAR LIKE '1%'
)
SELECT * EXCLUDE (tree) FROM ${icd_trees}
