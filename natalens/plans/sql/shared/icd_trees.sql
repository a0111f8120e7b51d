-- One tree for each value of `tree` in the including statement's `selected`.
SELECT
    tree,
    depth::INTEGER AS depth,
    CASE WHEN depth < 1 THEN 'Total' ELSE capitulo_cid10 END AS capitulo_cid10,
    CASE WHEN depth < 2 THEN 'Todos' ELSE grupo_cid10 END AS grupo_cid10,
    CASE WHEN depth < 3 THEN 'Todas' ELSE causabas_categoria END AS causabas_categoria,
    CASE WHEN depth < 4 THEN 'Todas' ELSE faixa_de_peso END AS faixa_de_peso,
    CASE WHEN depth < 5 THEN 'Todas' ELSE racacor END AS racacor,
    sum(obitos)::BIGINT AS obitos
FROM (SELECT *, unnest(range(6)) AS depth FROM selected)
GROUP BY ALL
