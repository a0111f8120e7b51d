SELECT
    uf, regiao, ano, capitulo_cid10, grupo_principais, causabas_categoria, tipo_do_obito, faixa_de_peso, racacor,
    sum(obitos)::BIGINT AS obitos
FROM ${facts}
WHERE ${is_neonatal} AND ${in_featured_state} AND racacor IS NOT NULL
GROUP BY ALL
