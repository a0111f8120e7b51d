SELECT
    municipio, uf, regiao, ano, capitulo_cid10, grupo_principais, causabas_categoria, tipo_do_obito, faixa_de_peso,
    racacor, sum(obitos)::BIGINT AS obitos
FROM ${labelled_facts}
WHERE tipo_do_obito = 'Fetais' AND ano = 2023 AND ${in_featured_state} AND municipio = 'Vila Brandélia'
GROUP BY ALL
