WITH
    nodes AS ${main_cause_report_national},
    with_ancestors AS (
        SELECT node.*, list(above.obitos ORDER BY above.depth) AS path
        FROM nodes AS node
        LEFT JOIN nodes AS above ON above.depth BETWEEN 1 AND node.depth
            AND above.capitulo_cid10 IS NOT DISTINCT FROM node.capitulo_cid10
            AND (above.depth < 2 OR above.grupo_principais = node.grupo_principais)
            AND (above.depth < 3 OR above.causabas_categoria IS NOT DISTINCT FROM node.causabas_categoria)
            AND (above.depth < 4 OR above.faixa_de_peso = node.faixa_de_peso)
            AND (above.depth < 5 OR above.racacor = node.racacor)
        GROUP BY ALL
    )
SELECT * EXCLUDE (path), row_number() OVER (
    ORDER BY depth = 0, path[1] DESC, capitulo_cid10 COLLATE pt NULLS LAST, capitulo_cid10,
        path[2] DESC NULLS FIRST, grupo_principais COLLATE pt, grupo_principais,
        path[3] DESC NULLS FIRST, causabas_categoria COLLATE pt NULLS LAST, causabas_categoria,
        path[4] DESC NULLS FIRST, ${weight_rank},
        path[5] DESC NULLS FIRST, ${race_rank}
) AS row_no
FROM with_ancestors
